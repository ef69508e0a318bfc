SELECT supplier_id,
       row_number() OVER (
           PARTITION BY supplier_id ORDER BY round(contribution, 6) DESC, place
       )::INTEGER AS driver_rank,
       contribution_name AS driver, contribution, composite_score
FROM ({contribution_values})
WHERE composite_score IS NOT NULL
QUALIFY driver_rank <= 3

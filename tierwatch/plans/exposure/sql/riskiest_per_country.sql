SELECT country,
       row_number() OVER (
           PARTITION BY country ORDER BY composite_score DESC, supplier_id
       )::INTEGER AS country_rank,
       supplier_id, supplier_name, composite_score, risk_tier, total_spend::DOUBLE AS total_spend
FROM ({scored})
WHERE country IS NOT NULL AND composite_score IS NOT NULL
QUALIFY country_rank <= 10

SELECT row_number() OVER (ORDER BY composite_score DESC NULLS LAST, supplier_id) - 1 AS position,
       supplier_id, composite_score
FROM ({scored})

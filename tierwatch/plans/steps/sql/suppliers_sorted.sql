SELECT supplier_id, composite_score
FROM ({scored})
ORDER BY composite_score DESC NULLS LAST, supplier_id

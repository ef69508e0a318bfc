SELECT supplier_name, composite_score, risk_tier
FROM ({scored})
ORDER BY composite_score NULLS LAST

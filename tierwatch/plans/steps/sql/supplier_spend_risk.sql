SELECT supplier_id, composite_score, total_spend::DOUBLE AS total_spend,
       {nearest_whole weighted 100000000} / 10000 AS spend_risk_index
FROM (
    SELECT *, total_spend * 100 * round(composite_score * 100)::BIGINT AS weighted FROM ({scored})
)

SELECT material, avg(points) / 100 AS avg_risk_score,
       count(DISTINCT supplier_name) AS supplier_count,
       coalesce(sum(annual_spend_usd), 0)::DOUBLE AS total_spend
FROM ({scored_records})
WHERE material IS NOT NULL
GROUP BY material
ORDER BY avg_risk_score DESC NULLS LAST

SELECT country, region, avg(composite_score) AS avg_risk_score, count(*) AS supplier_count,
       coalesce(sum(total_spend), 0)::DOUBLE AS total_spend
FROM ({scored})
WHERE country IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
ORDER BY country, region

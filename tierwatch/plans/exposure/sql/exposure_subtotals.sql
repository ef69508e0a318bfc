SELECT (3 - grouping(region) - grouping(country) - grouping(risk_tier))::INTEGER AS depth,
       region, country, risk_tier, count(*) AS supplier_count,
       coalesce(sum(total_spend), 0)::DOUBLE AS total_spend_usd,
       coalesce(sum(total_spend) FILTER (composite_score >= 40), 0)::DOUBLE AS high_risk_spend_usd,
       avg(composite_score) AS avg_risk_score
FROM ({scored})
GROUP BY ROLLUP (region, country, risk_tier)
HAVING count(*) > 0

SELECT risk_tier, count(*) AS supplier_count,
       round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS supplier_pct
FROM ({scored})
GROUP BY risk_tier
ORDER BY supplier_count DESC

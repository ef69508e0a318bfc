WITH totals AS (
    SELECT country, region, count(DISTINCT supplier_id) AS supplier_count,
           count(DISTINCT material) AS unique_materials, sum(annual_spend_usd) AS spend,
           sum(points) AS points, count(points) AS rated, spend * 1000000 AS scaled_spend,
           (SELECT sum(annual_spend_usd) * 100 FROM supply_chain_records) AS all_cents
    FROM ({scored_records})
    GROUP BY country, region
)
SELECT totals.country, totals.region, supplier_count, unique_materials,
       spend::DOUBLE AS total_spend_usd, {nearest_whole points rated} / 100 AS avg_risk_score,
       {nearest_whole scaled_spend all_cents} / 100 AS spend_concentration_pct, dependency_alert
FROM totals JOIN ({country_alerts}) AS alerts
    ON totals.country IS NOT DISTINCT FROM alerts.country
    AND totals.region IS NOT DISTINCT FROM alerts.region
ORDER BY avg_risk_score DESC NULLS LAST

WITH measures AS (
    SELECT material, sum(annual_spend_usd)::DOUBLE AS total_spend_usd,
           avg(lead_time_days) AS avg_lead_time, sum(points) AS points, count(points) AS rated
    FROM ({scored_records})
    GROUP BY material
)
SELECT flags.material, supplier_count, sole_source_suppliers, total_spend_usd, avg_lead_time,
       {nearest_whole points rated} / 100 AS avg_risk_score, sourcing_risk_flag
FROM ({material_flags}) AS flags
JOIN measures ON flags.material IS NOT DISTINCT FROM measures.material
ORDER BY sole_source_suppliers DESC, avg_risk_score DESC NULLS LAST

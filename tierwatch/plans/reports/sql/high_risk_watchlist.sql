SELECT supplier_id, supplier_name, country, composite_score, risk_tier,
       sum(annual_spend_usd)::DOUBLE AS total_annual_spend,
       sum(disruption_incidents)::BIGINT AS total_disruptions,
       avg(on_time_delivery_pct) AS avg_on_time, avg(quality_reject_pct) AS avg_reject_pct,
       regulatory_compliance
FROM ({scored_records})
WHERE composite_score >= 40
GROUP BY ALL
ORDER BY composite_score DESC

WITH flagged AS (
    SELECT supplier_id, count(*) FILTER (sole_source = 1) AS sole_source_count
    FROM supply_chain_records GROUP BY ALL
)
SELECT supplier_id, supplier_name, country, region, total_materials AS total_materials_supplied,
       total_spend::DOUBLE AS total_annual_spend_usd, avg_lead_time AS avg_lead_time_days,
       avg_on_time AS avg_on_time_delivery_pct, avg_quality_reject AS avg_quality_reject_pct,
       sole_source_count, avg_geo_risk AS avg_geo_risk_score, total_disruptions,
       composite_score, risk_tier, scored_on
FROM ({scored}) JOIN flagged USING (supplier_id)
ORDER BY composite_score DESC NULLS LAST

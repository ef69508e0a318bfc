-- One row per supplier and factor, missing values included.
SELECT supplier_id, unnest(range(7)) AS place, unnest([
           avg_sole_source, avg_geo_risk, avg_lead_time, avg_on_time, avg_quality_reject,
           avg_audit_days, total_disruptions
       ]) AS value
FROM ({factor_rows})

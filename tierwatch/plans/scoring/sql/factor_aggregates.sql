avg(sole_source) AS avg_sole_source,
avg(geopolitical_risk_score) AS avg_geo_risk,
avg(lead_time_days) AS avg_lead_time,
avg(on_time_delivery_pct) AS avg_on_time,
avg(quality_reject_pct) AS avg_quality_reject,
avg(last_audit_days_ago) AS avg_audit_days,
sum(disruption_incidents)::BIGINT AS total_disruptions

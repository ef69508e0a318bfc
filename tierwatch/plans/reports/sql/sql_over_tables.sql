SELECT region, risk_tier, count(*) AS record_count, count(DISTINCT supplier_id) AS supplier_count,
       sum(annual_spend_usd)::DOUBLE AS total_spend_usd
FROM ({scored_records})
WHERE lead_time_days >= 90
GROUP BY ALL

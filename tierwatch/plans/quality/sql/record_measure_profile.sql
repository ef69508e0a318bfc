WITH measures AS (
    SELECT unnest(range(9)) AS place, unnest([
        'annual_spend_usd', 'lead_time_days', 'on_time_delivery_pct', 'quality_reject_pct',
        'sole_source', 'geopolitical_risk_score', 'regulatory_compliance', 'last_audit_days_ago',
        'disruption_incidents'
    ]) AS measure
), verdicts AS (
    SELECT id, supplier_id, unnest(range(9)) AS place, unnest([
        annual_spend_usd >= 0, lead_time_days >= 0, on_time_delivery_pct BETWEEN 0 AND 100,
        quality_reject_pct BETWEEN 0 AND 100, sole_source IN (0, 1),
        geopolitical_risk_score BETWEEN 1 AND 10,
        regulatory_compliance IN ('FDA', 'EMA', 'Both', 'None'), last_audit_days_ago >= 0,
        disruption_incidents >= 0
    ]) AS in_range
    FROM supply_chain_records
)
SELECT measure, count(id) - count(in_range) AS null_count,
       count(*) FILTER (NOT in_range) AS invalid_count,
       count(DISTINCT supplier_id) - count(DISTINCT supplier_id) FILTER (in_range IS NOT NULL)
           AS silent_suppliers
FROM measures LEFT JOIN verdicts USING (place)
GROUP BY measure

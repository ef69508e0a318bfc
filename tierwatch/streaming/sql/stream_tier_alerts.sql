WITH days AS (
    SELECT DISTINCT supplier_id, record_date AS alert_on FROM supply_chain_records
), running AS (
    SELECT days.supplier_id, alert_on, {factor_aggregates}
    FROM days JOIN supply_chain_records AS record
        ON record.supplier_id = days.supplier_id AND record_date <= alert_on
    GROUP BY ALL
), ranges AS (
    SELECT * FROM running
    JOIN (SELECT supplier_id, COLUMNS('^(min|max)_') FROM ({factor_ranges})) USING (supplier_id)
)
SELECT supplier_id, alert_on, composite_score, risk_tier,
       lag(risk_tier) OVER (PARTITION BY supplier_id ORDER BY alert_on) AS previous_tier
FROM ({scores_from_ranges})
QUALIFY composite_score >= 40
    AND coalesce(previous_tier NOT IN (risk_tier, '🔴 CRITICAL'), true)

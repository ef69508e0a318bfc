WITH early_records AS (
    SELECT * FROM supply_chain_records WHERE record_date < DATE '2025-07-01'
), early_scores AS (
    WITH supply_chain_records AS (SELECT * FROM early_records)
    SELECT * FROM ({scored})
), lateness AS (
    SELECT supplier_id, 100 * avg(late::INTEGER) AS late_pct
    FROM ({distinct_lines})
    WHERE received_at >= TIMESTAMP '2025-07-01' AND received_at < TIMESTAMP '2026-01-01'
    GROUP BY supplier_id
), disrupted AS (
    SELECT DISTINCT supplier_id, true AS hit FROM disruption_events
    WHERE started_at >= TIMESTAMP '2025-07-01' AND started_at < TIMESTAMP '2026-01-01'
)
SELECT risk_tier, count(*) AS supplier_count, 100 * count(hit) / count(*) AS disrupted_pct,
       count(late_pct) AS delivering_suppliers, avg(late_pct) AS avg_late_pct
FROM early_scores LEFT JOIN lateness USING (supplier_id) LEFT JOIN disrupted USING (supplier_id)
GROUP BY risk_tier

WITH overdue AS (
    SELECT *, (DATE '2026-01-01' - promised_on)::INTEGER AS age
    FROM ({distinct_lines})
    WHERE supplier_id IS NOT NULL AND promised_on < DATE '2026-01-01'
        AND (received_at IS NULL OR received_at >= TIMESTAMP '2026-01-01')
)
SELECT supplier_id, count(*) AS overdue_lines, max(age) AS max_days_overdue,
       coalesce(sum(amount_usd) FILTER (age BETWEEN 1 AND 30), 0)::DOUBLE AS usd_1_30,
       coalesce(sum(amount_usd) FILTER (age BETWEEN 31 AND 90), 0)::DOUBLE AS usd_31_90,
       coalesce(sum(amount_usd) FILTER (age > 90), 0)::DOUBLE AS usd_over_90,
       composite_score, risk_tier
FROM overdue LEFT JOIN ({scored}) USING (supplier_id)
GROUP BY ALL

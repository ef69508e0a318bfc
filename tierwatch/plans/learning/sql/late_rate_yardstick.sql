-- The held-out lines of late_delivery_model, each with its supplier's smoothed earlier late rate.
WITH lines AS (
    SELECT * FROM ({distinct_lines}) WHERE ordered_on IS NOT NULL AND promised_on IS NOT NULL
), training AS (
    SELECT * FROM lines WHERE ordered_on < '2025-07-01' AND received_at < '2025-07-01'
), history AS (
    SELECT supplier_id, count(*) AS seen, count(*) FILTER (late) AS missed
    FROM training GROUP BY ALL
)
SELECT line_id, late,
       (coalesce(missed, 0) + 10 * (SELECT avg(late::INTEGER) FROM training))
       / (coalesce(seen, 0) + 10) AS late_rate
FROM lines LEFT JOIN history USING (supplier_id)
WHERE ordered_on >= '2025-07-01'

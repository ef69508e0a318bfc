WITH monthly AS (
    SELECT supplier_id, date_trunc('month', received_at)::DATE AS month_start,
           count(*) AS deliveries, sum(lead_days) AS days,
           100 * avg((NOT late)::INTEGER) AS on_time_pct
    FROM ({distinct_lines})
    WHERE supplier_id IS NOT NULL AND lead_days IS NOT NULL
    GROUP BY ALL
)
SELECT this.supplier_id, this.month_start, this.deliveries,
       this.days / this.deliveries AS avg_lead_days, this.on_time_pct,
       sum(recent.days) / sum(recent.deliveries) AS trailing_lead_days
FROM monthly AS this JOIN monthly AS recent
    ON recent.supplier_id = this.supplier_id
    AND date_diff('month', recent.month_start, this.month_start) BETWEEN 0 AND 2
GROUP BY ALL

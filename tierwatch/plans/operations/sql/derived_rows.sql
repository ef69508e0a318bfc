-- The derived records, with their amounts still exact decimals.
WITH totals AS (
    SELECT supplier_id, material, sum(amount_usd) AS annual_spend_usd,
           sum(lead_days) AS days, count(lead_days) AS deliveries,
           10000 * count(lead_days) FILTER (NOT late) AS punctual,
           count(lead_days) FILTER (promised_on IS NOT NULL) AS promised,
           10000 * sum(rejected_quantity) FILTER (lead_days >= 0 AND quantity > 0) AS rejected,
           sum(quantity) FILTER (lead_days >= 0 AND quantity > 0 AND rejected_quantity IS NOT NULL)
               AS inspected
    FROM ({distinct_lines})
    WHERE year(ordered_on) = 2025 AND supplier_id IS NOT NULL AND material IS NOT NULL
    GROUP BY ALL
)
SELECT supplier_id, material, annual_spend_usd,
       {nearest_whole days deliveries}::INTEGER AS lead_time_days,
       {nearest_whole punctual promised}::DECIMAL(16, 0) * 0.01 AS on_time_delivery_pct,
       {nearest_whole rejected inspected}::DECIMAL(16, 0) * 0.01 AS quality_reject_pct,
       (count(*) OVER (PARTITION BY material) = 1)::INTEGER AS sole_source,
       (
           SELECT count(DISTINCT incident_id) FROM disruption_events AS incident
           WHERE incident.supplier_id = totals.supplier_id AND incident.material = totals.material
               AND year(started_at) = 2025
       )::INTEGER AS disruption_incidents
FROM totals

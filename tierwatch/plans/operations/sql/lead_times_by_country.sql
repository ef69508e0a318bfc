-- The sorted lead times whose quantiles approx_lead_time_quantiles estimates.
SELECT country, list(lead_days ORDER BY lead_days) AS lead_times
FROM ({distinct_lines}) JOIN supplier_master USING (supplier_id)
WHERE lead_days IS NOT NULL
GROUP BY country

SELECT supplier_id, material, count(*) AS deliveries, avg(lead_days) AS avg_lead_days,
       365 * regr_slope(lead_days, ordered_on - DATE '2026-01-01') AS days_per_year,
       regr_intercept(lead_days, ordered_on - DATE '2026-01-01') AS projected_lead_days
FROM ({distinct_lines})
WHERE supplier_id IS NOT NULL AND material IS NOT NULL AND lead_days IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5 AND count(DISTINCT ordered_on) >= 2

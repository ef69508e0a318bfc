SELECT DISTINCT incident_id, line_id, supplier_id, material, cause,
       (received_at::DATE - promised_on)::INTEGER AS days_late, amount_usd
FROM disruption_events JOIN purchase_lines USING (supplier_id, material)
WHERE received_at BETWEEN started_at AND started_at + INTERVAL 720 HOURS AND days_late > 0

SELECT incident_id, incident.supplier_id, count(line_id) AS lines_hit,
       coalesce(sum(amount_usd), 0)::DOUBLE AS amount_hit_usd,
       count(line_id) FILTER (received_at IS NULL OR late) AS lines_missed
FROM (SELECT DISTINCT * EXCLUDE (remarks) FROM disruption_events) AS incident
LEFT JOIN ({distinct_lines}) AS line
    ON line.supplier_id = incident.supplier_id
    AND promised_on BETWEEN started_at::DATE AND coalesce(ended_at::DATE, DATE '2026-01-01')
    AND (incident.material IS NULL OR incident.material = line.material)
WHERE incident.supplier_id IS NOT NULL AND started_at IS NOT NULL
GROUP BY ALL

WITH spans AS (
    SELECT DISTINCT incident_id, supplier_id, started_at,
           least(ended_at, TIMESTAMP '2026-01-01') AS finished_at
    FROM disruption_events
    WHERE supplier_id IS NOT NULL AND started_at < finished_at
), openings AS (
    SELECT DISTINCT supplier_id, started_at AS opened_at FROM spans AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM spans AS other
        WHERE other.supplier_id = own.supplier_id
            AND other.started_at < own.started_at AND other.finished_at >= own.started_at
    )
), outages AS (
    SELECT spans.supplier_id, count(*) AS incidents,
           date_diff('microsecond', opened_at, max(finished_at)) / 3600e6 AS hours
    FROM spans ASOF JOIN openings
        ON spans.supplier_id = openings.supplier_id AND started_at >= opened_at
    GROUP BY spans.supplier_id, opened_at
)
SELECT supplier_id, sum(incidents)::BIGINT AS incident_count, count(*) AS outage_count,
       sum(hours) AS downtime_hours, max(hours) AS longest_hours
FROM outages
GROUP BY supplier_id

WITH marked AS (
    SELECT *, started_at > lag(started_at) OVER (PARTITION BY supplier_id ORDER BY started_at)
               + INTERVAL 168 HOURS AS after_gap
    FROM (SELECT DISTINCT incident_id, supplier_id, material, started_at FROM disruption_events)
    WHERE supplier_id IS NOT NULL AND started_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY supplier_id ORDER BY started_at) AS run
    FROM marked
)
SELECT supplier_id, min(started_at) AS first_started_at, max(started_at) AS last_started_at,
       count(*) AS incident_count, count(DISTINCT material) AS material_count
FROM numbered
GROUP BY supplier_id, run
HAVING count(*) >= 3

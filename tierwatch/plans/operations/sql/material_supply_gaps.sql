WITH pairs AS (
    SELECT DISTINCT supplier_id, material FROM ({known_records})
), stops AS (
    SELECT DISTINCT pairs.*, started_at, least(ended_at, TIMESTAMP '2026-01-01') AS finished_at
    FROM pairs JOIN disruption_events AS incident ON pairs.supplier_id = incident.supplier_id
    WHERE pairs.material = coalesce(incident.material, pairs.material) AND started_at < finished_at
), moments AS (
    SELECT DISTINCT material, unnest([started_at, finished_at]) AS gap_start FROM stops
), periods AS (
    SELECT *, lead(gap_start) OVER (PARTITION BY material ORDER BY gap_start) AS gap_end FROM moments
), sizes AS (
    SELECT material, count(*) AS supplier_count FROM pairs GROUP BY material
), all_down AS (
    SELECT material, gap_start, gap_end, supplier_count,
           gap_start IS DISTINCT FROM lag(gap_end) OVER (PARTITION BY material ORDER BY gap_start)
               AS opens_gap
    FROM periods JOIN stops USING (material) JOIN sizes USING (material)
    WHERE started_at <= gap_start AND finished_at >= gap_end
    GROUP BY material, gap_start, gap_end, supplier_count
    HAVING count(DISTINCT supplier_id) = supplier_count
), numbered AS (
    SELECT *, count_if(opens_gap) OVER (PARTITION BY material ORDER BY gap_start) AS gap
    FROM all_down
)
SELECT material, min(gap_start) AS gap_start, max(gap_end) AS gap_end,
       date_diff('microsecond', min(gap_start), max(gap_end)) / 3600e6 AS gap_hours, supplier_count
FROM numbered
GROUP BY material, gap, supplier_count

WITH ranges AS (
    SELECT *, count(*) OVER peers AS peer_count,
           min(COLUMNS('^avg_.*|^total_disruptions')) OVER peers AS "min_\0",
           max(COLUMNS('^avg_.*|^total_disruptions')) OVER peers AS "max_\0"
    FROM ({factor_rows})
    WINDOW peers AS (PARTITION BY region)
)
SELECT supplier_id, overall.region, overall.composite_score,
       regional.composite_score AS peer_score, regional.risk_tier AS peer_tier, peer_count
FROM ({scores_from_ranges}) AS regional JOIN ({scored}) AS overall USING (supplier_id)

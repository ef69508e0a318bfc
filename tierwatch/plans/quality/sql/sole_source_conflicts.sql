WITH pairs AS (
    SELECT supplier_id, material, count(*) FILTER (sole_source = 1) > 0 AS flagged,
           sum(annual_spend_usd)::DOUBLE AS spend_usd,
           count(*) OVER (PARTITION BY material) AS supplier_count
    FROM ({known_records})
    GROUP BY supplier_id, material
)
SELECT supplier_id, material, supplier_count,
       CASE WHEN flagged AND supplier_count > 1 THEN 'flagged_with_alternatives'
            WHEN NOT flagged AND supplier_count = 1 THEN 'unflagged_only_source' END AS conflict,
       spend_usd
FROM pairs
WHERE conflict IS NOT NULL

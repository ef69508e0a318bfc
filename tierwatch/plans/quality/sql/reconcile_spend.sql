WITH ordered AS (
    SELECT supplier_id, material, coalesce(sum(amount_usd), 0) AS ordered
    FROM ({distinct_lines})
    WHERE year(ordered_on) = 2025 AND supplier_id IS NOT NULL AND material IS NOT NULL
    GROUP BY ALL
), recorded AS (
    SELECT supplier_id, material, coalesce(sum(annual_spend_usd), 0) AS recorded
    FROM supply_chain_records
    WHERE material IS NOT NULL AND supplier_id IN (SELECT supplier_id FROM ordered)
    GROUP BY ALL
)
SELECT supplier_id, material, recorded::DOUBLE AS recorded_usd, ordered::DOUBLE AS ordered_usd,
       CASE WHEN recorded IS NULL THEN 'not_recorded'
            WHEN ordered IS NULL THEN 'not_ordered'
            WHEN abs(recorded - ordered) * 20 <= abs(recorded) THEN 'agrees'
            ELSE 'differs' END AS status
FROM recorded FULL JOIN ordered USING (supplier_id, material)

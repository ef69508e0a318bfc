WITH merged_suppliers AS ({merge_supplier_changes}),
merged_records AS ({merge_record_changes}),
later AS (
    WITH supplier_master AS (SELECT * EXCLUDE (last_change_id) FROM merged_suppliers),
    supply_chain_records AS (SELECT * FROM merged_records)
    SELECT * FROM ({scored})
)
SELECT supplier_id, earlier.composite_score AS old_score, earlier.risk_tier AS old_tier,
       later.composite_score AS new_score, later.risk_tier AS new_tier,
       CASE WHEN old_tier IS NULL THEN 'added'
            WHEN new_tier IS NULL THEN 'removed'
            WHEN old_tier = new_tier THEN 'same'
            WHEN coalesce(new_score, 0) > coalesce(old_score, 0) THEN 'up'
            ELSE 'down' END AS movement
FROM ({scored}) AS earlier FULL JOIN later USING (supplier_id)

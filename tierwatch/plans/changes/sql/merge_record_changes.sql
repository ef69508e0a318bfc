SELECT DISTINCT *, NULL AS last_change_id
FROM supply_chain_records ANTI JOIN record_changes USING (id)
UNION ALL
SELECT * EXCLUDE (change_id, change_kind, changed_at), change_id
FROM record_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_kind <> 'delete'

SELECT *, NULL AS last_change_id FROM supplier_master ANTI JOIN supplier_changes USING (supplier_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_kind, changed_at), change_id
FROM supplier_changes
QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_kind <> 'delete'

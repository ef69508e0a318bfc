WITH merged_suppliers AS ({merge_supplier_changes}),
merged_records AS ({merge_record_changes}),
old_bounds AS (SELECT supplier_id, COLUMNS('^(min|max)_') FROM ({factor_ranges})),
on_old_scale AS (
    WITH ranges AS (
        SELECT * FROM old_bounds JOIN (
            SELECT supplier_id, {factor_aggregates}
            FROM merged_records JOIN merged_suppliers USING (supplier_id) GROUP BY ALL
        ) USING (supplier_id)
    )
    {scores_from_ranges}
)
SELECT supplier_id, old_score, new_score,
       composite_score - old_score AS own_effect, new_score - composite_score AS scale_effect
FROM ({rescore_after_changes}) JOIN on_old_scale USING (supplier_id)

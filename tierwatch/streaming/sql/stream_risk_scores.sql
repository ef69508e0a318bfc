WITH merged_records AS ({merge_record_changes})
SELECT supplier_id, total_materials, total_spend::DOUBLE AS total_spend, composite_score, risk_tier
FROM (
    WITH supply_chain_records AS (SELECT * FROM merged_records)
    SELECT * FROM ({scored})
)

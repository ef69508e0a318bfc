WITH supplier_master AS (
    SELECT supplier_id, supplier_name, country, region
    FROM ({load_suppliers}) WHERE status = 'loaded'
), supply_chain_records AS (
    SELECT * FROM ({load_supply_records}) WHERE status = 'loaded'
)
SELECT supplier_id, supplier_name, country, region, total_materials,
       total_spend::DOUBLE AS total_spend, composite_score, risk_tier, scored_on
FROM ({scored})

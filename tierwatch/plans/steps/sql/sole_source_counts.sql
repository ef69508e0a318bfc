SELECT supplier_id, count(*) FILTER (sole_source = 1) AS sole_source_count
FROM supply_chain_records
GROUP BY supplier_id

SELECT supplier_id, count(*) AS record_count,
       count(COLUMNS(* EXCLUDE (id, supplier_id, material, record_date))) AS "\0_count"
FROM supply_chain_records
GROUP BY supplier_id

WITH breaches AS (
    SELECT 'supplier_master' AS table_name, supplier_id AS row_key, [
               if(count(*) OVER (PARTITION BY supplier_id) > 1, 'duplicate_key', NULL),
               if(supplier_name IS NULL, 'null_supplier_name', NULL),
               if(country IS NULL, 'null_country', NULL),
               if(region IS NULL, 'null_region', NULL)
           ] AS rules
    FROM supplier_master
    UNION ALL
    SELECT 'supply_chain_records', id::VARCHAR, [
               if(count(*) OVER (PARTITION BY id) > 1, 'duplicate_key', NULL),
               if(material IS NULL, 'null_material', NULL),
               if(supplier_id IS NOT NULL
                  AND supplier_id NOT IN (SELECT supplier_id FROM supplier_master),
                  'unknown_supplier', NULL)
           ]
    FROM supply_chain_records
)
SELECT table_name, rule, row_key, count(*) AS row_count
FROM (SELECT table_name, row_key, unnest(rules) AS rule FROM breaches)
WHERE rule IS NOT NULL
GROUP BY ALL

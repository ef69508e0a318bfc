-- The true counts that frequent_materials estimates.
SELECT material, count(*) AS records
FROM supply_chain_records
WHERE material IS NOT NULL
GROUP BY material

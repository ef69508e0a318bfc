SELECT country, count(DISTINCT supplier_id) AS supplier_count,
       count(DISTINCT material) AS material_count
FROM ({records_with_suppliers})
GROUP BY country

WITH ranges AS (
    SELECT supplier_id, country, material, count(*) OVER (PARTITION BY supplier_id) AS size
    FROM ({known_records})
    GROUP BY supplier_id, country, material
)
SELECT a.supplier_id AS supplier_a, b.supplier_id AS supplier_b, count(*) AS shared_materials,
       count(*) / (a.size + b.size - count(*)) AS similarity, a.country = b.country AS same_country
FROM ranges AS a JOIN ranges AS b ON a.material = b.material AND a.supplier_id < b.supplier_id
GROUP BY a.supplier_id, b.supplier_id, a.size, b.size, a.country, b.country
HAVING shared_materials >= 3 AND similarity >= 0.5

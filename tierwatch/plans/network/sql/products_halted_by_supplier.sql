WITH sole AS (
    SELECT material, any_value(supplier_id) AS supplier_id
    FROM ({known_records}) GROUP BY material HAVING count(DISTINCT supplier_id) = 1
)
SELECT supplier_id, product, count(*) AS blocking_materials, min(steps) AS fewest_steps
FROM ({base_material_paths}) JOIN sole USING (material)
GROUP BY ALL

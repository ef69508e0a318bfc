WITH sole AS (
    SELECT material, any_value(country) AS country
    FROM ({known_records})
    GROUP BY material
    HAVING count(DISTINCT country) = 1 AND count(country) = count(*)
)
SELECT country, product, count(*) AS blocking_materials, min(steps) AS fewest_steps
FROM ({base_material_paths}) JOIN sole USING (material)
GROUP BY ALL

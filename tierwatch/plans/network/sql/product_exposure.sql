WITH sourcing AS (
    SELECT material, count(DISTINCT supplier_id) AS suppliers, min(composite_score) AS best_score
    FROM ({scored_records}) GROUP BY material
)
SELECT product, count(material) AS base_materials,
       count(material) FILTER (suppliers IS NULL) AS unsourced_materials,
       count(material) FILTER (suppliers = 1) AS single_source_materials,
       max(best_score) AS worst_best_score, max(steps) AS deepest_level
FROM (SELECT DISTINCT product FROM material_inputs)
LEFT JOIN ({base_material_paths}) USING (product)
LEFT JOIN sourcing USING (material)
GROUP BY product

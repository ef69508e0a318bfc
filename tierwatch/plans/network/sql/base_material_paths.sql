-- Each product with each base material it reaches, and the fewest steps to it.
WITH RECURSIVE reached(product, material, steps) USING KEY (product, material) AS (
    SELECT DISTINCT product, input_material, 1 FROM material_inputs WHERE input_material IS NOT NULL
    UNION ALL
    SELECT DISTINCT reached.product, next.input_material, reached.steps + 1
    FROM reached JOIN material_inputs AS next ON next.product = reached.material
    ANTI JOIN recurring.reached AS known
        ON known.product = reached.product AND known.material = next.input_material
    WHERE next.input_material IS NOT NULL
)
SELECT * FROM reached WHERE material NOT IN (SELECT product FROM material_inputs)

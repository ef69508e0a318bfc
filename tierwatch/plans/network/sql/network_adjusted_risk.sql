WITH RECURSIVE rated AS (
    SELECT supplier_id, composite_score FROM ({scored}) WHERE composite_score IS NOT NULL
), pairs AS (
    SELECT DISTINCT supplier_id, composite_score, material
    FROM rated JOIN supply_chain_records USING (supplier_id) WHERE material IS NOT NULL
), passes(pass, supplier_id, adjusted_score) AS (
    SELECT 0, supplier_id, composite_score FROM rated
    UNION ALL
    SELECT pass + 1, supplier_id, composite_score / 2 + avg(material_risk) / 2
    FROM (
        SELECT *, avg(adjusted_score) OVER (PARTITION BY material) AS material_risk
        FROM passes JOIN pairs USING (supplier_id) WHERE pass < 50
    )
    GROUP BY pass, supplier_id, composite_score
)
SELECT supplier_id, composite_score, coalesce(adjusted_score, composite_score) AS adjusted_score
FROM rated LEFT JOIN (SELECT * FROM passes WHERE pass = 50) USING (supplier_id)

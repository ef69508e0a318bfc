WITH pairs AS (
    SELECT DISTINCT supplier_id, material, composite_score, country
    FROM ({scored_records}) WHERE material IS NOT NULL
)
SELECT own.supplier_id, own.material, own.composite_score,
       other.supplier_id AS backup_supplier_id, other.country AS backup_country,
       other.composite_score AS backup_score
FROM (SELECT * FROM pairs WHERE composite_score >= 40) AS own
LEFT JOIN pairs AS other
    ON other.material = own.material AND other.country <> own.country
    AND other.composite_score < own.composite_score
QUALIFY row_number() OVER (
    PARTITION BY own.supplier_id, own.material ORDER BY other.composite_score, other.supplier_id
) = 1

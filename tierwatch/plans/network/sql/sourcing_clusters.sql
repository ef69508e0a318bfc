WITH RECURSIVE pairs AS (
    SELECT DISTINCT supplier_id, material, country FROM ({known_records})
), labels(supplier_id, cluster_id) USING KEY (supplier_id) AS (
    SELECT DISTINCT supplier_id, supplier_id FROM pairs
    UNION ALL
    SELECT pairs.supplier_id, min(offered.cluster_id)
    FROM (
        SELECT material, min(cluster_id) AS cluster_id
        FROM labels JOIN pairs USING (supplier_id) GROUP BY material
    ) AS offered
    JOIN pairs USING (material)
    JOIN recurring.labels AS held ON held.supplier_id = pairs.supplier_id
    WHERE offered.cluster_id < held.cluster_id
    GROUP BY pairs.supplier_id
), clusters AS (
    SELECT cluster_id, count(DISTINCT supplier_id) AS cluster_suppliers,
           count(DISTINCT material) AS cluster_materials,
           count(DISTINCT country) AS cluster_countries
    FROM labels JOIN pairs USING (supplier_id)
    GROUP BY cluster_id
)
SELECT * FROM labels JOIN clusters USING (cluster_id)

-- Materials with two suppliers, neither a catalogue distributor, and the clearly safer of the two.
WITH pairs AS (
    SELECT material, supplier_id, composite_score, count(*) OVER (PARTITION BY supplier_id) AS size
    FROM ({scored_records})
    GROUP BY material, supplier_id, composite_score
)
SELECT material, arg_min(supplier_id, composite_score) AS supplier_id
FROM pairs
GROUP BY material
HAVING count(*) = 2 AND max(size) < 100 AND max(composite_score) > min(composite_score) + 1

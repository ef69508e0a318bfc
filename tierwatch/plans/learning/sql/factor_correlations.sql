WITH factors AS ({factor_list}),
observed AS (SELECT * FROM ({factor_values}) WHERE value IS NOT NULL),
paired AS (
    SELECT a.place AS place_a, b.place AS place_b, count(*) AS suppliers,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
              corr(a.value, b.value), NULL) AS correlation
    FROM observed AS a JOIN observed AS b USING (supplier_id)
    GROUP BY ALL
)
SELECT a.factor AS factor_a, b.factor AS factor_b,
       coalesce(suppliers, 0) AS supplier_count, correlation
FROM factors AS a JOIN factors AS b ON a.place < b.place
LEFT JOIN paired ON place_a = a.place AND place_b = b.place

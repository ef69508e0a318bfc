SELECT country, avg(points) FILTER (is_first) / 100 AS mean_per_supplier,
       avg(points) / 100 AS mean_per_record
FROM (
    SELECT *, row_number() OVER (PARTITION BY supplier_id) = 1 AS is_first FROM ({scored_records})
)
GROUP BY country

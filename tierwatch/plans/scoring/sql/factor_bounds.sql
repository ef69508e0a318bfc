SELECT factor, min(value) AS min_value, max(value) AS max_value,
       count(value) AS supplier_count, count(supplier_id) - count(value) AS missing_count
FROM ({factor_list}) LEFT JOIN ({factor_values}) USING (place)
GROUP BY factor

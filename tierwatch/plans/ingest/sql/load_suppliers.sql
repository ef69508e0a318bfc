WITH split AS (
    SELECT line_id,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){4}') AS well_formed,
           list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
           ) AS fields
    FROM supplier_files
    WHERE raw_line NOT IN ('', 'supplier_id,supplier_name,country,region')
), faults AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                   WHEN list_contains(fields, '') THEN 'missing_value' END AS fault
    FROM split
), checked AS (
    SELECT *, coalesce(fault, if(
               line_id = min(line_id) OVER (PARTITION BY fault, fields[1]),
               'loaded', 'duplicate_key'
           )) AS status
    FROM faults
)
SELECT line_id, status, kept[1] AS supplier_id, kept[2] AS supplier_name,
       kept[3] AS country, kept[4] AS region
FROM (SELECT *, if(status = 'loaded', fields, NULL) AS kept FROM checked)

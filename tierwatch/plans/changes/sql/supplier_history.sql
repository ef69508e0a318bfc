WITH events AS (
    SELECT *, NULL::TIMESTAMP AS valid_from, false AS deleted FROM supplier_master
    UNION ALL
    SELECT supplier_id, supplier_name, country, region, changed_at, change_kind = 'delete'
    FROM supplier_changes
    QUALIFY row_number() OVER (PARTITION BY supplier_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM events
    WINDOW in_order AS (PARTITION BY supplier_id ORDER BY valid_from NULLS FIRST)
    QUALIFY deleted OR lag(deleted, 1, true) OVER in_order
        OR supplier_name IS DISTINCT FROM lag(supplier_name) OVER in_order
        OR country IS DISTINCT FROM lag(country) OVER in_order
        OR region IS DISTINCT FROM lag(region) OVER in_order
)
SELECT * EXCLUDE (deleted),
       lead(valid_from) OVER (PARTITION BY supplier_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM turns
QUALIFY NOT deleted

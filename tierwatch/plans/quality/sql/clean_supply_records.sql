WITH records AS (
    SELECT DISTINCT id, supplier_id, material, record_date FROM supply_chain_records
), only_matches AS (
    SELECT lower(trim(supplier_id, ' ')) AS form, min(supplier_id) AS supplier_id
    FROM supplier_master GROUP BY form HAVING count(*) = 1
), spellings AS (
    SELECT lower(trim(material, ' ')) AS form, material
    FROM records WHERE trim(material, ' ') <> '' GROUP BY material
    QUALIFY row_number() OVER (PARTITION BY form ORDER BY count(*) DESC, material) = 1
), repaired AS (
    SELECT id, coalesce(known.supplier_id, only_matches.supplier_id) AS supplier_id,
           spellings.material, record_date
    FROM records
    LEFT JOIN supplier_master AS known ON known.supplier_id = records.supplier_id
    LEFT JOIN only_matches ON only_matches.form = lower(trim(records.supplier_id, ' '))
    LEFT JOIN spellings ON spellings.form = lower(trim(records.material, ' '))
), judged AS (
    SELECT *, if(supplier_id IS NULL OR material IS NULL, NULL, first_value(id) OVER (
        PARTITION BY supplier_id, material ORDER BY record_date DESC NULLS LAST, id DESC
    )) AS kept_id
    FROM repaired
)
SELECT id, supplier_id, material,
       CASE WHEN supplier_id IS NULL THEN 'no_supplier'
            WHEN material IS NULL THEN 'no_material'
            WHEN id <> kept_id THEN 'superseded'
            ELSE 'kept' END AS status,
       kept_id
FROM judged

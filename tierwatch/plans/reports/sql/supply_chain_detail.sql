SELECT supplier_name, country, region,
       * EXCLUDE (supplier_name, country, region, id, supplier_id, record_date, scored_on, points)
FROM ({scored_records})

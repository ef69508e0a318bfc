SELECT supplier_id, count(*) AS record_count,
       coalesce(sum(annual_spend_usd), 0)::DOUBLE AS spend_usd,
       (
           SELECT if(count(*) = 1, any_value(known.supplier_id), NULL) FROM supplier_master AS known
           WHERE upper(trim(known.supplier_id, ' ')) = upper(trim(record.supplier_id, ' '))
       ) AS likely_supplier_id
FROM supply_chain_records AS record ANTI JOIN supplier_master USING (supplier_id)
GROUP BY supplier_id

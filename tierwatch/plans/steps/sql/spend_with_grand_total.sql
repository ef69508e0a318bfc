SELECT supplier_id, sum(annual_spend_usd)::DOUBLE AS total_spend,
       (sum(sum(annual_spend_usd)) OVER ())::DOUBLE AS grand_total
FROM supply_chain_records
GROUP BY supplier_id

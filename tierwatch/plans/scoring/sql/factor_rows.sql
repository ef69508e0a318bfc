-- Each known supplier's factors, with its spend still an exact decimal.
SELECT supplier_id, supplier_name, country, region, {factor_aggregates},
       count(*) AS total_materials, sum(annual_spend_usd) AS total_spend
FROM supply_chain_records JOIN supplier_master USING (supplier_id)
GROUP BY ALL

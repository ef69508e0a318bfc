-- The true counts that approx_sourcing_breadth estimates.
SELECT 2 - grouping(region) - grouping(country) AS depth, region, country,
       count(DISTINCT supplier_id) AS suppliers, count(DISTINCT material) AS materials
FROM supply_chain_records JOIN supplier_master USING (supplier_id)
GROUP BY ROLLUP (region, country)

-- The suppliers that duplicate_suppliers considers, each with its spend.
SELECT supplier_id, supplier_name, country, coalesce(sum(annual_spend_usd), 0) AS spend
FROM supplier_master LEFT JOIN supply_chain_records USING (supplier_id)
WHERE supplier_name IS NOT NULL AND country IS NOT NULL
GROUP BY ALL

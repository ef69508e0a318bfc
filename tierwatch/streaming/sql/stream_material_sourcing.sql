SELECT material, supplier_count, sole_source_suppliers, total_spend_usd, sourcing_risk_flag
FROM ({sole_source_materials})
WHERE material IS NOT NULL

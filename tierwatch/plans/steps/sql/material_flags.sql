SELECT material, count(DISTINCT supplier_id) AS supplier_count,
       count(*) FILTER (sole_source = 1) AS sole_source_suppliers,
       CASE WHEN supplier_count = 1 THEN '🔴 SINGLE SOURCE — CRITICAL'
            WHEN sole_source_suppliers > 0 THEN '🟠 PARTIAL SOLE SOURCE'
            ELSE '🟢 MULTI-SOURCED' END AS sourcing_risk_flag
FROM ({records_with_suppliers})
GROUP BY material

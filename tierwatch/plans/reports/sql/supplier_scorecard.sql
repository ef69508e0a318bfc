SELECT row_number() OVER (ORDER BY composite_score DESC NULLS LAST, supplier_id) - 1 AS position,
       supplier_name, country, composite_score, risk_tier, total_materials,
       {dollars_of total_spend} AS total_spend
FROM ({scored})
ORDER BY position

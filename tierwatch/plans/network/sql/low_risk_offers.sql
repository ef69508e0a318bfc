-- What low_risk_supplier_panel has to cover, and with whom.
SELECT DISTINCT supplier_id, material
FROM ({scored_records})
WHERE composite_score < 40 AND material IS NOT NULL

SELECT supplier_id, composite_score, risk_tier FROM ({scored})

SELECT supplier_id, total_spend::DOUBLE / 1e6 AS spend_millions, composite_score, risk_tier
FROM ({scored})

SELECT * FROM ({persist_risk_scores}) WHERE composite_score >= 40

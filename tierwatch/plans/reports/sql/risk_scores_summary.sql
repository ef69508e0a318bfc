SELECT * FROM ({persist_risk_scores}) ORDER BY composite_score DESC NULLS LAST

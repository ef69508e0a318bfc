SELECT avg(composite_score) AS avg_risk_score FROM ({scored})

SELECT country, avg_risk_score, traffic_light, risk_band FROM ({country_risk_summary})

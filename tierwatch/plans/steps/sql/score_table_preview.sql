{persist_risk_scores}

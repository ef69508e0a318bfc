{risk_scores_summary}

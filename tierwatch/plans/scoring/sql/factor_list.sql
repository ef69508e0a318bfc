-- The factors in the order of the model.
SELECT * FROM (VALUES
    (0, 'avg_sole_source', 'score_sole_source', 30),
    (1, 'avg_geo_risk', 'score_geo', 20),
    (2, 'avg_lead_time', 'score_lead_time', 15),
    (3, 'avg_on_time', 'score_delivery', 15),
    (4, 'avg_quality_reject', 'score_quality', 10),
    (5, 'avg_audit_days', 'score_audit', 5),
    (6, 'total_disruptions', 'score_disruptions', 5)
) AS factors(place, factor, contribution_name, weight)

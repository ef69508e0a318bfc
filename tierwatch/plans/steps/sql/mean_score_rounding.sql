SELECT material, points / rated / 100 AS unrounded_mean,
       {nearest_whole points rated} / 100 AS avg_risk_score
FROM (
    SELECT material, sum(points) AS points, count(points) AS rated
    FROM ({scored_records}) GROUP BY material
)

WITH scenarios AS (
    SELECT *, (unrounded_score + contribution) * 100 / (100 + weight) AS score,
           round_even(score * 100, 0) / 100 AS rounded
    FROM ({contribution_values})
    WHERE composite_score IS NOT NULL
)
SELECT supplier_id, composite_score, risk_tier,
       min(score) AS lowest_score, max(score) AS highest_score,
       (count(*) FILTER ({tier_of rounded} <> risk_tier))::INTEGER AS tier_changes
FROM scenarios
GROUP BY ALL

SELECT country, avg(composite_score::DECIMAL(5, 2)) AS avg_risk_score,
       printf('%.1f', avg_risk_score) AS score_label,
       floor(avg_risk_score / 5)::INTEGER AS score_bucket,
       CASE WHEN avg_risk_score >= 60 THEN 'RED'
            WHEN avg_risk_score >= 40 THEN 'YELLOW'
            ELSE 'GREEN' END AS traffic_light,
       {tier_of avg_risk_score} AS risk_band
FROM ({scored})
WHERE country IS NOT NULL
GROUP BY country
ORDER BY avg_risk_score DESC NULLS LAST

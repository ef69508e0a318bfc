SELECT 'supplier_dashboard' AS report, count(*) AS row_count,
       sum(total_annual_spend_usd) AS spend_total, sum(composite_score) AS score_total
FROM ({supplier_dashboard})
UNION ALL
SELECT 'country_dependency', count(*), sum(total_spend_usd), sum(avg_risk_score)
FROM ({country_dependency})
UNION ALL
SELECT 'sole_source_materials', count(*), sum(total_spend_usd), sum(avg_risk_score)
FROM ({sole_source_materials})
UNION ALL
SELECT 'high_risk_watchlist', count(*), sum(total_annual_spend), sum(composite_score)
FROM ({high_risk_watchlist})
UNION ALL
SELECT 'compliance_gaps', count(*), sum(at_risk_spend_usd), sum(composite_score)
FROM ({compliance_gaps})
UNION ALL
SELECT 'spend_risk_concentration', count(*), sum(total_spend_usd), sum(composite_score)
FROM ({spend_risk_concentration})

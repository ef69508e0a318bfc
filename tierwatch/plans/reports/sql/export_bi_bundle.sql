SELECT 'Full_Supply_Chain_Data' AS dataset, count(*) AS row_count,
       sum(annual_spend_usd)::DOUBLE AS spend_total, sum(composite_score) AS score_total
FROM ({supply_chain_detail})
UNION ALL
SELECT 'Risk_Scores_Summary', count(*), NULL, sum(composite_score) FROM ({risk_scores_summary})
UNION ALL
SELECT 'Country_Risk_Rollup', count(*), sum(total_spend), sum(avg_risk_score)
FROM ({country_risk_rollup})
UNION ALL
SELECT 'Material_Risk_View', count(*), sum(total_spend), sum(avg_risk_score)
FROM ({material_risk_view})

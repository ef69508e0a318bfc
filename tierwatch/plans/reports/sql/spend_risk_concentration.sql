WITH totals AS (
    SELECT supplier_name, country, composite_score, risk_tier, sum(annual_spend_usd) AS spend,
           spend * 1000000 AS scaled_spend, spend * 100 * any_value(points) AS weighted,
           (SELECT sum(annual_spend_usd) * 100 FROM supply_chain_records) AS all_cents
    FROM ({scored_records})
    GROUP BY supplier_name, country, composite_score, risk_tier
)
SELECT supplier_name, country, spend::DOUBLE AS total_spend_usd, composite_score, risk_tier,
       {nearest_whole scaled_spend all_cents} / 100 AS spend_share_pct,
       {nearest_whole weighted 100000000} / 10000 AS spend_risk_index,
       {strategic_flag_of composite_score spend} AS strategic_flag
FROM totals
ORDER BY spend_risk_index DESC NULLS LAST

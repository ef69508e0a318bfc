SELECT supplier_id, {nearest_whole scaled_spend all_cents} / 100 AS spend_share_pct
FROM (
    SELECT supplier_id, sum(annual_spend_usd) * 1000000 AS scaled_spend,
           sum(sum(annual_spend_usd)) OVER () * 100 AS all_cents
    FROM supply_chain_records
    GROUP BY supplier_id
)

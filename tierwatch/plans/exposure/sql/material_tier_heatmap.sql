WITH spend AS (
    SELECT material,
           coalesce(sum(annual_spend_usd) FILTER (risk_tier LIKE '%CRITICAL'), 0) AS critical,
           coalesce(sum(annual_spend_usd) FILTER (risk_tier LIKE '%HIGH'), 0) AS high,
           coalesce(sum(annual_spend_usd) FILTER (risk_tier LIKE '%MEDIUM'), 0) AS medium,
           coalesce(sum(annual_spend_usd) FILTER (risk_tier LIKE '%LOW'), 0) AS low
    FROM ({scored_records})
    WHERE material IS NOT NULL
    GROUP BY material
)
SELECT material, critical::DOUBLE AS critical_spend, high::DOUBLE AS high_spend,
       medium::DOUBLE AS medium_spend, low::DOUBLE AS low_spend,
       100 * (critical + high)::DOUBLE / nullif(critical + high + medium + low, 0)::DOUBLE
           AS high_risk_pct
FROM spend

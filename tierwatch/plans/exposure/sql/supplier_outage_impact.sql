WITH pairs AS (
    SELECT supplier_id, material, composite_score, sum(annual_spend_usd) AS spend,
           count(*) OVER rivals = 0 AS lost,
           NOT lost AND coalesce(min(composite_score) OVER rivals >= 40, true) AS weak
    FROM ({scored_records})
    WHERE material IS NOT NULL
    GROUP BY supplier_id, material, composite_score
    WINDOW rivals AS (
        PARTITION BY material
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT supplier_id, scores.composite_score, count(material) AS materials_supplied,
       count(*) FILTER (lost) AS materials_lost, count(*) FILTER (weak) AS materials_weak,
       coalesce(sum(spend) FILTER (lost), 0)::DOUBLE AS lost_spend_usd,
       coalesce(sum(spend) FILTER (weak), 0)::DOUBLE AS weak_spend_usd
FROM ({scored}) AS scores LEFT JOIN pairs USING (supplier_id)
GROUP BY ALL

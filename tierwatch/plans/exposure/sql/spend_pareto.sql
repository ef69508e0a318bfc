WITH exposures AS (
    SELECT supplier_id, total_spend * composite_score::DECIMAL(5, 2) AS exposure
    FROM ({scored})
    WHERE exposure > 0
)
SELECT supplier_id, exposure::DOUBLE / 100 AS exposure_usd,
       row_number() OVER ranked AS exposure_rank,
       100 * (sum(exposure) OVER ranked)::DOUBLE / (sum(exposure) OVER ())::DOUBLE
           AS cumulative_pct,
       (sum(exposure) OVER ranked - exposure) * 5 < sum(exposure) OVER () * 4 AS in_core
FROM exposures
WINDOW ranked AS (ORDER BY exposure DESC, supplier_id)

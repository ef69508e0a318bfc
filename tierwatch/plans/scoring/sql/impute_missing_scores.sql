WITH filled AS (
    SELECT *, coalesce(
               contribution,
               if(country IS NULL, NULL, median(contribution) OVER (PARTITION BY place, country)),
               median(contribution) OVER (PARTITION BY place)
           ) AS value
    FROM ({contribution_values})
), summed AS (
    SELECT supplier_id, (7 - count(contribution))::INTEGER AS missing_factors,
           if(count(value) = 7, sum(value ORDER BY place), NULL) AS provisional_score,
           round_even(provisional_score * 100, 0) / 100 AS rounded
    FROM filled
    WHERE composite_score IS NULL
    GROUP BY supplier_id
)
SELECT * EXCLUDE (rounded), {tier_of rounded} AS provisional_tier FROM summed

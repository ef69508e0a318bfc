WITH ratings AS (
    SELECT country, valid_from, arg_max(risk_level, rating_id) AS risk_level
    FROM country_ratings WHERE risk_level IS NOT NULL GROUP BY ALL
), rated AS (
    SELECT record.*, (
               SELECT arg_max(risk_level, valid_from) FROM ratings
               WHERE ratings.country = supplier.country AND valid_from <= record.record_date
           ) AS risk_level
    FROM supply_chain_records AS record JOIN supplier_master AS supplier USING (supplier_id)
), rescored AS (
    WITH supply_chain_records AS (
        SELECT * REPLACE (coalesce(risk_level, geopolitical_risk_score) AS geopolitical_risk_score)
        FROM rated
    )
    SELECT * FROM ({scored})
)
SELECT supplier_id, rated_records, earlier.composite_score AS old_score,
       earlier.risk_tier AS old_tier, rescored.avg_geo_risk,
       rescored.composite_score AS new_score, rescored.risk_tier AS new_tier
FROM ({scored}) AS earlier
JOIN rescored USING (supplier_id)
JOIN (SELECT supplier_id, count(risk_level) AS rated_records FROM rated GROUP BY ALL)
    USING (supplier_id)

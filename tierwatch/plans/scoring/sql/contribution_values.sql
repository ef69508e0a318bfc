-- One row per supplier and contribution, missing ones included.
SELECT * FROM (
    SELECT supplier_id, country, unrounded_score, composite_score, risk_tier,
           unnest(range(7)) AS place, unnest([*COLUMNS('^score_')]) AS contribution
    FROM ({scored})
) JOIN ({factor_list}) USING (place)

-- Every record of a scored supplier. `points` is the score in whole hundredths.
SELECT record.*, supplier_name, country, region, composite_score, risk_tier, scored_on,
       round(composite_score * 100)::BIGINT AS points
FROM supply_chain_records AS record JOIN ({scored}) USING (supplier_id)

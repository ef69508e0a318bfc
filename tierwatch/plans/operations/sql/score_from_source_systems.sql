WITH current_ratings AS (
    SELECT country, risk_level FROM country_ratings
    WHERE risk_level IS NOT NULL AND valid_from <= DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY valid_from DESC, rating_id DESC) = 1
), supply_chain_records AS (
    SELECT derived.*, last_audit_days_ago, risk_level AS geopolitical_risk_score
    FROM ({derived_rows}) AS derived
    JOIN ({audit_status}) USING (supplier_id)
    JOIN supplier_master USING (supplier_id)
    LEFT JOIN current_ratings USING (country)
)
SELECT supplier_id, total_materials, total_spend::DOUBLE AS total_spend,
       composite_score, risk_tier, scored_on
FROM ({scored})

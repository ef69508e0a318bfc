WITH month_ends AS (
    SELECT number AS month, last_day(make_date(2025, number, 1)) AS month_end
    FROM range(1, 13) AS months(number)
), history AS (
    SELECT month, month_end, supplier_id, composite_score, risk_tier
    FROM (
        WITH dated AS (
            SELECT * FROM supply_chain_records JOIN month_ends ON record_date <= month_end
        ), ranges AS (
            SELECT *,
                   min(COLUMNS('^avg_.*|^total_disruptions')) OVER same_day AS "min_\0",
                   max(COLUMNS('^avg_.*|^total_disruptions')) OVER same_day AS "max_\0"
            FROM (
                SELECT month, month_end, supplier_id, {factor_aggregates}
                FROM dated JOIN supplier_master USING (supplier_id) GROUP BY ALL
            )
            WINDOW same_day AS (PARTITION BY month)
        )
        {scores_from_ranges}
    )
)
SELECT this.month_end AS scored_on, this.supplier_id, this.composite_score, this.risk_tier,
       earlier.composite_score AS previous_score, earlier.risk_tier AS previous_tier
FROM history AS this
LEFT JOIN history AS earlier
    ON earlier.supplier_id = this.supplier_id AND earlier.month = this.month - 1

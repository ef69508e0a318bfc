SELECT * REPLACE (
    annual_spend_usd::DOUBLE AS annual_spend_usd,
    on_time_delivery_pct::DOUBLE AS on_time_delivery_pct,
    quality_reject_pct::DOUBLE AS quality_reject_pct
)
FROM ({derived_rows})

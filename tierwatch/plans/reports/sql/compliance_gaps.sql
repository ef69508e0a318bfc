SELECT supplier_name, country, regulatory_compliance, last_audit_days_ago,
       count(*) AS materials_supplied, sum(annual_spend_usd)::DOUBLE AS at_risk_spend_usd,
       composite_score, risk_tier,
       {compliance_flag_of regulatory_compliance last_audit_days_ago} AS compliance_flag
FROM ({scored_records})
GROUP BY ALL
ORDER BY last_audit_days_ago DESC NULLS LAST, composite_score DESC NULLS LAST

SELECT id, supplier_id, regulatory_compliance, last_audit_days_ago,
       {compliance_flag_of regulatory_compliance last_audit_days_ago} AS compliance_flag
FROM supply_chain_records

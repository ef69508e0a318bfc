SELECT DISTINCT change_id, changed_at, id, supplier_id, supplier_name, country, material,
       annual_spend_usd,
       {compliance_flag_of regulatory_compliance last_audit_days_ago} AS compliance_flag
FROM record_changes LEFT JOIN supplier_master USING (supplier_id)
WHERE change_kind <> 'delete' AND (regulatory_compliance = 'None' OR last_audit_days_ago > 365)

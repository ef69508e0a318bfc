SELECT id, supplier_id, material, last_audit_days_ago, composite_score
FROM ({scored_records})
ORDER BY last_audit_days_ago DESC NULLS LAST, composite_score DESC NULLS LAST, id

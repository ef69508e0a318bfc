WITH counted AS (
    SELECT * FROM supplier_audits
    WHERE audited_on <= DATE '2026-01-01' AND outcome IN ('pass', 'fail')
    QUALIFY row_number() OVER (
        PARTITION BY supplier_id, authority ORDER BY audited_on DESC, audit_id DESC
    ) = 1
), status AS (
    SELECT supplier_id, (DATE '2026-01-01' - max(audited_on))::INTEGER AS last_audit_days_ago,
           list(authority) FILTER (outcome = 'pass' AND authority IN ('FDA', 'EMA')) AS passed,
           if(len(passed) = 2, 'Both', coalesce(passed[1], 'None')) AS regulatory_compliance
    FROM supplier_master LEFT JOIN counted USING (supplier_id)
    GROUP BY supplier_id
)
SELECT * EXCLUDE (passed),
       {compliance_flag_of regulatory_compliance last_audit_days_ago} AS compliance_flag
FROM status

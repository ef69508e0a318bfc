CASE WHEN $1 = 'None' THEN '🔴 NON-COMPLIANT — IMMEDIATE REVIEW'
     WHEN $2 > 365 THEN '🟠 AUDIT OVERDUE (>1 year)'
     WHEN $2 > 180 THEN '🟡 AUDIT DUE SOON (>6 months)'
     ELSE '🟢 COMPLIANT' END

CASE WHEN $1 >= 40 AND $2 > 5000000 THEN '⚠️  HIGH-SPEND HIGH-RISK — STRATEGIC PRIORITY'
     WHEN $1 >= 40 THEN '🟠 HIGH RISK — MODERATE SPEND'
     WHEN $2 > 5000000 THEN '💰 HIGH SPEND — MONITOR RISK'
     ELSE '✅ ACCEPTABLE' END

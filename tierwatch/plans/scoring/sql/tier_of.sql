CASE WHEN $1 >= 60 THEN '🔴 CRITICAL'
     WHEN $1 >= 40 THEN '🟠 HIGH'
     WHEN $1 >= 25 THEN '🟡 MEDIUM'
     ELSE '🟢 LOW' END

SELECT country, region, avg(points) / 100 AS mean_per_record,
       CASE WHEN mean_per_record >= 60 THEN 'CRITICAL DEPENDENCY'
            WHEN mean_per_record >= 40 THEN 'HIGH DEPENDENCY'
            WHEN mean_per_record >= 25 THEN 'MODERATE DEPENDENCY'
            ELSE 'LOW DEPENDENCY' END AS dependency_alert
FROM ({scored_records})
GROUP BY country, region

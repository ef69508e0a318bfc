SELECT floor(composite_score / 5)::INTEGER AS score_bucket, count(*) AS supplier_count
FROM ({scored})
GROUP BY ALL

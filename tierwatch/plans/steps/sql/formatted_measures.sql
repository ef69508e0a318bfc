SELECT supplier_id, {dollars_of total_spend} AS spend_label,
       printf('%.1f', composite_score) AS score_label
FROM ({scored})

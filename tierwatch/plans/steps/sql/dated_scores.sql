SELECT supplier_id, composite_score, scored_on, scored_on::VARCHAR AS scored_on_text
FROM ({scored})

SELECT supplier_id, COLUMNS('^score_'), composite_score FROM ({scored})

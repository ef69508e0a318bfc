SELECT supplier_id, COLUMNS('^score_') FROM ({scored})

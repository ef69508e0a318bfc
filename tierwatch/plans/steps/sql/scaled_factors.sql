SELECT supplier_id, COLUMNS('_scaled$') FROM ({scored})

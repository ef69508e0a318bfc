SELECT supplier_id, unrounded_score, composite_score FROM ({scored})

SELECT supplier_id, composite_score, total_spend::DOUBLE AS total_spend,
       {strategic_flag_of composite_score total_spend} AS strategic_flag
FROM ({scored})

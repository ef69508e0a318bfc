SELECT * EXCLUDE (scored_on, points) FROM ({scored_records})

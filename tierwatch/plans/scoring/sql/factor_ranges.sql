-- The factors beside their bounds over the whole population.
WITH factor_rows AS ({factor_rows})
SELECT *,
       min(COLUMNS('^avg_.*|^total_disruptions')) OVER () AS "min_\0",
       max(COLUMNS('^avg_.*|^total_disruptions')) OVER () AS "max_\0"
FROM factor_rows

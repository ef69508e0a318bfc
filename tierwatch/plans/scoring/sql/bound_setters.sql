SELECT factor, bound, supplier_id, value, lead(value) OVER outermost_first AS next_value,
       100 * abs(value - next_value) / nullif(span, 0) AS stretch_pct
FROM (
    SELECT *, unnest(['min', 'max']) AS bound,
           max(value) OVER (PARTITION BY place) - min(value) OVER (PARTITION BY place) AS span
    FROM ({factor_values}) JOIN ({factor_list}) USING (place)
    WHERE value IS NOT NULL
)
WINDOW outermost_first AS (
    PARTITION BY factor, bound ORDER BY if(bound = 'max', -value, value), supplier_id
)
QUALIFY row_number() OVER outermost_first = 1

-- Per supplier: the lines that were open and not yet due on a given day, and what became of them.
SELECT supplier_id, count(*) AS open_lines, count(late) AS received, count(*) FILTER (late) AS late
FROM ({distinct_lines})
WHERE ordered_on < '$1' AND promised_on >= '$1' AND coalesce(received_at >= '$1', true)
GROUP BY supplier_id

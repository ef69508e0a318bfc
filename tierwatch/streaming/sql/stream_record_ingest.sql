SELECT sent_at::DATE AS sent_on, status, count(*) AS message_count,
       count(DISTINCT supplier_id) AS supplier_count,
       coalesce(sum(annual_spend_usd), 0)::DOUBLE AS spend_usd
FROM ({load_supply_records})
JOIN (SELECT DISTINCT message_id, sent_at FROM record_messages) USING (message_id)
GROUP BY ALL

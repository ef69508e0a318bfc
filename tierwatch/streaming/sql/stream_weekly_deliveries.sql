SELECT date_trunc('week', received_at)::DATE AS week_start, country, count(*) AS receipts,
       count(*) FILTER (late) AS late_receipts,
       coalesce(sum(quantity), 0)::BIGINT AS received_quantity,
       coalesce(sum(rejected_quantity), 0)::BIGINT AS rejected_quantity,
       coalesce(sum(amount_usd), 0)::DOUBLE AS amount_usd
FROM ({distinct_lines}) LEFT JOIN supplier_master USING (supplier_id)
WHERE received_at IS NOT NULL
GROUP BY ALL

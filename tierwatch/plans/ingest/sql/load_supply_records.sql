WITH messages AS (
    SELECT DISTINCT message_id,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END
               AS body
    FROM record_messages
), entries AS (
    SELECT message_id, key, type, value ->> '$' AS text
    FROM messages, json_each(body)
    QUALIFY row_number() OVER (PARTITION BY message_id, key ORDER BY id DESC) = 1
), judged AS (
    SELECT message_id, key,
           if(type = 'BOOLEAN', if(text = 'true', '1', '0'), text) AS text,
           type = 'NULL' OR coalesce(CASE
               WHEN key IN ('supplier_id', 'material', 'regulatory_compliance')
                   THEN type = 'VARCHAR'
               WHEN key = 'record_date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
                   AND try_cast(text AS DATE) IS NOT NULL
               WHEN key = 'annual_spend_usd' THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   AND try_cast(text AS DECIMAL(18, 2)) IS NOT NULL
               WHEN key IN ('on_time_delivery_pct', 'quality_reject_pct')
                   THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   AND abs(try_cast(text AS DECIMAL(18, 2))) < 1000
               WHEN key = 'sole_source' AND type = 'BOOLEAN' THEN true
               WHEN key IN ('lead_time_days', 'sole_source', 'geopolitical_risk_score',
                            'last_audit_days_ago', 'disruption_incidents')
                   THEN type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INTEGER) IS NOT NULL
               ELSE true
           END, false) AS fits
    FROM entries
), objects AS (
    SELECT message_id, bool_and(fits) AS fits, map(list(key), list(text)) AS given
    FROM judged GROUP BY message_id
), checked AS (
    SELECT message_id,
           CASE WHEN body IS NULL THEN 'malformed'
                WHEN NOT fits THEN 'bad_value'
                WHEN given['material'] IS NULL THEN 'missing_material'
                ELSE 'loaded' END AS status,
           if(status = 'loaded',
              map_concat(map(['sole_source', 'disruption_incidents'], ['0', '0']), given),
              NULL) AS kept
    FROM messages LEFT JOIN objects USING (message_id)
)
SELECT message_id, status, kept['supplier_id'] AS supplier_id, kept['material'] AS material,
       kept['annual_spend_usd']::DECIMAL(18, 2) AS annual_spend_usd,
       kept['lead_time_days']::INTEGER AS lead_time_days,
       kept['on_time_delivery_pct']::DECIMAL(5, 2) AS on_time_delivery_pct,
       kept['quality_reject_pct']::DECIMAL(5, 2) AS quality_reject_pct,
       kept['sole_source']::INTEGER AS sole_source,
       kept['geopolitical_risk_score']::INTEGER AS geopolitical_risk_score,
       kept['regulatory_compliance'] AS regulatory_compliance,
       kept['last_audit_days_ago']::INTEGER AS last_audit_days_ago,
       kept['disruption_incidents']::INTEGER AS disruption_incidents,
       kept['record_date']::DATE AS record_date
FROM checked

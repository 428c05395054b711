WITH uses AS (
    SELECT log_date, relay_id, unnest(key_names) AS key_name, unnest(json_type(body, '$.*')) AS type_name
    FROM decoded_log
), daily AS (
    SELECT log_date, key_name,
        CASE
            WHEN type_name = 'VARCHAR' THEN 'string'
            WHEN type_name IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type_name)
            ELSE 'number'
        END AS json_type,
        count(*) AS envelopes, count(DISTINCT relay_id) AS relay_count
    FROM uses GROUP BY ALL
)
SELECT *, key_name IN ('sender', 'recipient', 'id', 'string', 'file', 'filename') AS is_known,
    log_date = min(log_date) OVER (PARTITION BY key_name, json_type) AS is_new
FROM daily

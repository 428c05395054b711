-- Each different message text, decoded. DuckDB's parser also takes NaN, trailing commas and repeated keys.
WITH texts AS (
    SELECT raw FROM frames UNION SELECT raw FROM receipts
), parsed AS MATERIALIZED (
    SELECT raw, CASE
        WHEN json_valid(raw) AND NOT regexp_matches(
            regexp_replace(raw, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]'
        ) THEN raw
    END AS doc
    FROM texts
), checked AS MATERIALIZED (
    SELECT raw, CASE
        WHEN doc IS NULL OR len(json_keys(doc)) > list_unique(json_keys(doc)) THEN 'invalid_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(doc, '$.sender') <> 'VARCHAR' OR json_type(doc, '$.id') <> 'VARCHAR'
            OR json_type(doc, '$.recipient') NOT IN ('VARCHAR', 'NULL')
            OR json_type(doc, '$.string') NOT IN ('VARCHAR', 'NULL')
            OR json_type(doc, '$.file') NOT IN ('VARCHAR', 'NULL')
            OR json_type(doc, '$.filename') NOT IN ('VARCHAR', 'NULL') THEN 'bad_type'
    END AS error, CASE WHEN error IS NULL THEN doc END AS body
    FROM parsed
), fields AS MATERIALIZED (
    SELECT raw, error, body, json_keys(body) AS key_names,
        body ->> '$.sender' AS sender, body ->> '$.recipient' AS recipient, body ->> '$.id' AS id,
        body ->> '$.string' AS text, body ->> '$.file' AS file, body ->> '$.filename' AS filename
    FROM checked
)
SELECT *,
    list_has_any(key_names, ['string', 'file']) AS is_parcel,
    CASE WHEN file IS NOT NULL THEN ltrim(split_part(trim(filename, './'), '/', -1), '.') END AS safe_name,
    regexp_replace(file, '[^A-Za-z0-9+/=]', '', 'g') AS symbols,
    CASE
        WHEN filename IS NULL THEN NULL
        WHEN safe_name = '' THEN 'empty_name'
        WHEN length(symbols) % 4 > 0 OR NOT regexp_full_match(symbols, '[^=]*={0,2}') THEN 'bad_base64'
    END AS file_error,
    CASE WHEN filename IS NOT NULL AND file_error IS NULL THEN from_base64(symbols) END AS content
FROM fields

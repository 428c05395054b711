SELECT path, safe_name, safe_name = '' AS is_empty, uses, count(*) OVER (PARTITION BY safe_name) AS same_name_paths
FROM (
    SELECT path, ltrim(split_part(trim(path, './'), '/', -1), '.') AS safe_name, count(DISTINCT request_id) AS uses
    FROM requests WHERE path IS NOT NULL GROUP BY path
)

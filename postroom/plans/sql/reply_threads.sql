WITH RECURSIVE parents AS MATERIALIZED (
    SELECT m.id, p.id AS parent_id, m.us - p.us AS reply_us
    FROM letters m
    LEFT JOIN letters p ON p.sender = m.recipient AND p.recipient = m.sender
        AND p.us < m.us AND p.us >= m.us - 600000000
    QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY p.us DESC, p.id DESC) = 1
), threads AS (
    SELECT *, id AS root_id, 0 AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.*, t.root_id, t.depth + 1 FROM parents p JOIN threads t ON t.id = p.parent_id
)
SELECT * FROM threads

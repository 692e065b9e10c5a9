WITH names AS (
    SELECT DISTINCT seq, length(rtrim(author_name, ' ')) > 100 AS is_long,
        CASE WHEN NOT is_long THEN left(author_name, 100) END AS name
    FROM book_requests
),
created AS (
    SELECT name, min(seq) AS created_at,
        (SELECT coalesce(max(author_id), 0) FROM authors)
            + row_number() OVER (ORDER BY min(seq)) AS new_id
    FROM names ANTI JOIN authors USING (name)
    WHERE name IS NOT NULL
    GROUP BY name
)
SELECT seq,
    CASE
        WHEN is_long THEN 'too_long'
        WHEN name IS NULL THEN 'not_null'
        WHEN seq = created_at THEN 'created'
        ELSE 'existing'
    END AS status,
    coalesce(new_id, (SELECT min(a.author_id) FROM authors a WHERE a.name = names.name))
        AS author_id
FROM names LEFT JOIN created USING (name)

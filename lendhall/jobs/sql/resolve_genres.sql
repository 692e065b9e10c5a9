WITH names AS (
    SELECT DISTINCT seq, length(rtrim(genre_name, ' ')) > 50 AS is_long,
        CASE WHEN NOT is_long THEN left(genre_name, 50) END AS name
    FROM book_requests
),
created AS (
    SELECT name, min(seq) AS created_at,
        (SELECT coalesce(max(genre_id), 0) FROM genres)
            + row_number() OVER (ORDER BY min(seq)) AS new_id
    FROM names ANTI JOIN genres USING (name)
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
    coalesce(new_id, (SELECT min(g.genre_id) FROM genres g WHERE g.name = names.name)) AS genre_id
FROM names LEFT JOIN created USING (name)

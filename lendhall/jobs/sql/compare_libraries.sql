WITH records AS (
    SELECT 'authors' AS table_name, false AS is_later, to_json(t) AS record FROM authors t
    UNION ALL SELECT 'authors', true, to_json(t) FROM later_authors t
    UNION ALL SELECT 'genres', false, to_json(t) FROM genres t
    UNION ALL SELECT 'genres', true, to_json(t) FROM later_genres t
    UNION ALL SELECT 'books', false, to_json(t) FROM books t
    UNION ALL SELECT 'books', true, to_json(t) FROM later_books t
    UNION ALL SELECT 'readers', false, to_json(t) FROM readers t
    UNION ALL SELECT 'readers', true, to_json(t) FROM later_readers t
    UNION ALL SELECT 'borrowings', false, to_json(t) FROM borrowings t
    UNION ALL SELECT 'borrowings', true, to_json(t) FROM later_borrowings t
),
matched AS (
    SELECT table_name, (record ->> '$$.*')[1]::BIGINT AS row_id,
        any_value(json_keys(record)[2:]) AS names,
        any_value((record ->> '$$.*')[2:]) FILTER (NOT is_later) AS old_values,
        any_value((record ->> '$$.*')[2:]) FILTER (is_later) AS new_values
    FROM records
    GROUP BY ALL
)
SELECT table_name, row_id,
    CASE WHEN old_values IS NULL THEN 'inserted' WHEN new_values IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_type,
    CASE WHEN change_type = 'updated' THEN array_to_string(list_filter(
        names, lambda name, i: old_values[i] IS DISTINCT FROM new_values[i]), ',')
    END AS changed_columns,
    array_to_string([coalesce(t, '<null>') FOR t IN old_values], '|') AS old_text,
    array_to_string([coalesce(t, '<null>') FOR t IN new_values], '|') AS new_text
FROM matched
WHERE old_values IS DISTINCT FROM new_values

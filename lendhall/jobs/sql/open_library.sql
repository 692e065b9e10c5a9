WITH $last_ids,
filled AS (
    UNPIVOT (
        SELECT 'authors' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM authors
        UNION ALL BY NAME
        SELECT 'genres' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM genres
        UNION ALL BY NAME
        SELECT 'books' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM books
        UNION ALL BY NAME
        SELECT 'readers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM readers
        UNION ALL BY NAME
        SELECT 'borrowings' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM borrowings
    )
    ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_count
)
SELECT table_name, column_name,
    CASE
        WHEN ends_with(column_name, '_id') THEN 'bigint'
        WHEN ends_with(column_name, '_date') THEN 'date'
        WHEN column_name IN ('birth_year', 'year_published', 'pages') THEN 'int'
        WHEN column_name = 'returned' THEN 'boolean'
        ELSE 'string'
    END AS data_type,
    row_count, row_count - filled_count AS null_count, last_id
FROM filled JOIN last_ids USING (table_name)

WITH $script_values,
$last_ids,
author_rows AS (
    WITH checked AS (
        SELECT seq, table_name, NULL::VARCHAR AS claim, false AS is_taken,
            CASE
                WHEN length(rtrim(name, ' ')) > 100 OR length(rtrim(country, ' ')) > 50
                    THEN 'too_long'
                WHEN name IS NULL THEN 'not_null'
            END AS refusal
        FROM script_values WHERE table_name = 'authors'
    )
    $verdict_and_id
),
genre_rows AS (
    WITH checked AS (
        SELECT seq, table_name, left(name, 50) AS claim,
            claim IN (SELECT name FROM genres) AS is_taken,
            CASE
                WHEN length(rtrim(name, ' ')) > 50 THEN 'too_long'
                WHEN name IS NULL THEN 'not_null'
            END AS refusal
        FROM script_values WHERE table_name = 'genres'
    )
    $verdict_and_id
),
book_rows AS (
    WITH checked AS (
        SELECT seq, table_name, left(isbn, 20) AS claim,
            claim IN (SELECT isbn FROM books) AS is_taken,
            CASE
                WHEN length(rtrim(title, ' ')) > 200 OR length(rtrim(isbn, ' ')) > 20
                    THEN 'too_long'
                WHEN title IS NULL THEN 'not_null'
                WHEN author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM authors
                        UNION ALL SELECT row_id FROM author_rows WHERE status = 'ok')
                    OR genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genres
                        UNION ALL SELECT row_id FROM genre_rows WHERE status = 'ok')
                    THEN 'foreign_key'
            END AS refusal
        FROM script_values WHERE table_name = 'books'
    )
    $verdict_and_id
),
reader_rows AS (
    WITH checked AS (
        SELECT seq, table_name, left(email, 100) AS claim,
            claim IN (SELECT email FROM readers) AS is_taken,
            CASE
                WHEN date_texts[1] IS NOT NULL AND dates[1] IS NULL THEN 'malformed'
                WHEN length(rtrim(full_name, ' ')) > 100 OR length(rtrim(email, ' ')) > 100
                    OR length(rtrim(phone, ' ')) > 20 THEN 'too_long'
                WHEN full_name IS NULL THEN 'not_null'
            END AS refusal
        FROM script_values WHERE table_name = 'readers'
    )
    $verdict_and_id
),
loan_rows AS (
    WITH checked AS (
        SELECT seq, table_name, NULL::VARCHAR AS claim, false AS is_taken,
            CASE
                WHEN date_texts[2] IS NOT NULL AND dates[2] IS NULL
                    OR date_texts[3] IS NOT NULL AND dates[3] IS NULL THEN 'malformed'
                WHEN book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books
                        UNION ALL SELECT row_id FROM book_rows WHERE status = 'ok')
                    OR reader_id IS NOT NULL AND reader_id NOT IN (SELECT reader_id FROM readers
                        UNION ALL SELECT row_id FROM reader_rows WHERE status = 'ok')
                    THEN 'foreign_key'
            END AS refusal
        FROM script_values WHERE table_name = 'borrowings'
    )
    $verdict_and_id
)
FROM author_rows
UNION ALL FROM genre_rows
UNION ALL FROM book_rows
UNION ALL FROM reader_rows
UNION ALL FROM loan_rows
UNION ALL
SELECT seq, table_name, 'malformed', NULL FROM import_rows ANTI JOIN last_ids USING (table_name)

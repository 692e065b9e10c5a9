WITH author_rows AS (
    SELECT author_id AS row_id,
        CASE
            WHEN length(rtrim(name, ' ')) > 100 OR length(rtrim(country, ' ')) > 50 THEN 'too_long'
            WHEN name IS NULL THEN 'not_null'
            ELSE 'ok'
        END AS status
    FROM authors
),
genre_rows AS (
    SELECT genre_id AS row_id,
        CASE
            WHEN length(rtrim(name, ' ')) > 50 THEN 'too_long'
            WHEN name IS NULL THEN 'not_null'
        END AS refusal,
        coalesce(refusal, CASE
            WHEN genre_id > min(genre_id) OVER (PARTITION BY left(name, 50), refusal) THEN 'unique'
            ELSE 'ok'
        END) AS status
    FROM genres
),
book_rows AS (
    SELECT book_id AS row_id,
        coalesce(refusal, CASE
            WHEN isbn IS NOT NULL
                AND book_id > min(book_id) OVER (PARTITION BY left(isbn, 20), refusal) THEN 'unique'
            ELSE 'ok'
        END) AS status
    FROM (
        SELECT *,
            CASE
                WHEN length(rtrim(title, ' ')) > 200 OR length(rtrim(isbn, ' ')) > 20
                    THEN 'too_long'
                WHEN title IS NULL THEN 'not_null'
                WHEN author_id IS NOT NULL
                    AND author_id NOT IN (SELECT row_id FROM author_rows WHERE status = 'ok')
                    OR genre_id IS NOT NULL
                    AND genre_id NOT IN (SELECT row_id FROM genre_rows WHERE status = 'ok')
                    THEN 'foreign_key'
            END AS refusal
        FROM books
    )
),
reader_rows AS (
    SELECT reader_id AS row_id,
        CASE
            WHEN length(rtrim(full_name, ' ')) > 100 OR length(rtrim(email, ' ')) > 100
                OR length(rtrim(phone, ' ')) > 20 THEN 'too_long'
            WHEN full_name IS NULL THEN 'not_null'
        END AS refusal,
        coalesce(refusal, CASE
            WHEN email IS NOT NULL
                AND reader_id > min(reader_id) OVER (PARTITION BY left(email, 100), refusal)
                THEN 'unique'
            ELSE 'ok'
        END) AS status
    FROM readers
),
loan_rows AS (
    SELECT borrowing_id AS row_id,
        CASE
            WHEN book_id IS NOT NULL
                AND book_id NOT IN (SELECT row_id FROM book_rows WHERE status = 'ok')
                OR reader_id IS NOT NULL
                AND reader_id NOT IN (SELECT row_id FROM reader_rows WHERE status = 'ok')
                THEN 'foreign_key'
            ELSE 'ok'
        END AS status
    FROM borrowings
)
SELECT 'authors' AS table_name, row_id, status FROM author_rows
UNION ALL SELECT 'genres', row_id, status FROM genre_rows
UNION ALL SELECT 'books', row_id, status FROM book_rows
UNION ALL SELECT 'readers', row_id, status FROM reader_rows
UNION ALL SELECT 'borrowings', row_id, status FROM loan_rows

WITH listed AS (
    SELECT 'authors' AS table_name, author_id AS row_id,
        [name, birth_year::VARCHAR, country] AS texts
    FROM authors
    UNION ALL SELECT 'genres', genre_id, [name] FROM genres
    UNION ALL
    SELECT 'books', book_id,
        [title, author_id::VARCHAR, genre_id::VARCHAR, year_published::VARCHAR,
            pages::VARCHAR, isbn]
    FROM books
    UNION ALL
    SELECT 'readers', reader_id, [full_name, email, phone, registration_date::VARCHAR] FROM readers
    UNION ALL
    SELECT 'borrowings', borrowing_id,
        [book_id::VARCHAR, reader_id::VARCHAR, borrow_date::VARCHAR, return_date::VARCHAR,
            returned::VARCHAR]
    FROM borrowings
)
SELECT table_name, row_id, array_to_string([coalesce(t, '<null>') FOR t IN texts], '|') AS row_text
FROM listed

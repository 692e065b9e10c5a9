WITH found(table_name, column_name, row_id) AS (
    SELECT 'authors', 'author_id', author_id FROM authors WHERE author_id IS NULL
    UNION ALL SELECT 'authors', 'name', author_id FROM authors WHERE name IS NULL
    UNION ALL SELECT 'genres', 'genre_id', genre_id FROM genres WHERE genre_id IS NULL
    UNION ALL SELECT 'genres', 'name', genre_id FROM genres WHERE name IS NULL
    UNION ALL SELECT 'books', 'book_id', book_id FROM books WHERE book_id IS NULL
    UNION ALL SELECT 'books', 'title', book_id FROM books WHERE title IS NULL
    UNION ALL SELECT 'readers', 'reader_id', reader_id FROM readers WHERE reader_id IS NULL
    UNION ALL SELECT 'readers', 'full_name', reader_id FROM readers WHERE full_name IS NULL
    UNION ALL SELECT 'borrowings', 'borrowing_id', NULL FROM borrowings WHERE borrowing_id IS NULL
)
SELECT table_name, column_name, 'not_null' AS rule, row_id FROM found

WITH cells(table_name, column_name, row_id, cell) AS (
    SELECT 'authors', 'author_id', author_id, author_id::VARCHAR FROM authors
    UNION ALL SELECT 'genres', 'genre_id', genre_id, genre_id::VARCHAR FROM genres
    UNION ALL SELECT 'genres', 'name', genre_id, name FROM genres
    UNION ALL SELECT 'books', 'book_id', book_id, book_id::VARCHAR FROM books
    UNION ALL SELECT 'books', 'isbn', book_id, isbn FROM books
    UNION ALL SELECT 'readers', 'reader_id', reader_id, reader_id::VARCHAR FROM readers
    UNION ALL SELECT 'readers', 'email', reader_id, email FROM readers
    UNION ALL
    SELECT 'borrowings', 'borrowing_id', borrowing_id, borrowing_id::VARCHAR FROM borrowings
)
SELECT table_name, column_name, 'unique' AS rule, row_id
FROM cells
QUALIFY count(cell) OVER (PARTITION BY table_name, column_name, cell) > 1

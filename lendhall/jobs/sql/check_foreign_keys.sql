WITH dangling(table_name, column_name, row_id, link) AS (
    SELECT 'books', 'author_id', book_id, author_id FROM books ANTI JOIN authors USING (author_id)
    UNION ALL
    SELECT 'books', 'genre_id', book_id, genre_id FROM books ANTI JOIN genres USING (genre_id)
    UNION ALL
    SELECT 'borrowings', 'book_id', borrowing_id, book_id
    FROM borrowings ANTI JOIN books USING (book_id)
    UNION ALL
    SELECT 'borrowings', 'reader_id', borrowing_id, reader_id
    FROM borrowings ANTI JOIN readers USING (reader_id)
)
SELECT table_name, column_name, 'foreign_key' AS rule, row_id FROM dangling WHERE link IS NOT NULL

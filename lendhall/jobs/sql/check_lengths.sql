WITH texts(table_name, column_name, row_id, text, longest) AS (
    SELECT 'authors', 'name', author_id, name, 100 FROM authors
    UNION ALL SELECT 'authors', 'country', author_id, country, 50 FROM authors
    UNION ALL SELECT 'genres', 'name', genre_id, name, 50 FROM genres
    UNION ALL SELECT 'books', 'title', book_id, title, 200 FROM books
    UNION ALL SELECT 'books', 'isbn', book_id, isbn, 20 FROM books
    UNION ALL SELECT 'readers', 'full_name', reader_id, full_name, 100 FROM readers
    UNION ALL SELECT 'readers', 'email', reader_id, email, 100 FROM readers
    UNION ALL SELECT 'readers', 'phone', reader_id, phone, 20 FROM readers
)
SELECT table_name, column_name, 'too_long' AS rule, row_id
FROM texts
WHERE length(rtrim(text, ' ')) > longest

last_ids AS (
    SELECT 'authors' AS table_name, coalesce(max(author_id), 0) AS last_id FROM authors
    UNION ALL SELECT 'genres', coalesce(max(genre_id), 0) FROM genres
    UNION ALL SELECT 'books', coalesce(max(book_id), 0) FROM books
    UNION ALL SELECT 'readers', coalesce(max(reader_id), 0) FROM readers
    UNION ALL SELECT 'borrowings', coalesce(max(borrowing_id), 0) FROM borrowings
)

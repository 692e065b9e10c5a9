WITH $new_books,
deleted AS (SELECT book_id FROM delete_requests WHERE kind = 'book'),
removed AS (SELECT author_id FROM books SEMI JOIN deleted USING (book_id)),
remaining AS (
    SELECT author_id FROM books ANTI JOIN deleted USING (book_id)
    UNION ALL SELECT author_id FROM new_books
)
SELECT author_id, name,
    (SELECT count(*) FROM removed b WHERE b.author_id = a.author_id) AS books_removed,
    (SELECT count(*) FROM new_books b WHERE b.author_id = a.author_id) AS books_added,
    (SELECT count(*) FROM remaining b WHERE b.author_id = a.author_id) AS book_count
FROM (SELECT author_id, name FROM authors UNION ALL SELECT author_id, name FROM new_authors) a

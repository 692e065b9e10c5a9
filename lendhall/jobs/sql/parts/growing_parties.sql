$new_books,
$new_readers,
known_books(book_id, since) AS (
    SELECT book_id, NULL::BIGINT FROM books UNION ALL SELECT book_id, seq FROM new_books
),
known_readers(reader_id, since) AS (
    SELECT reader_id, NULL::BIGINT FROM readers UNION ALL SELECT reader_id, seq FROM new_readers
)

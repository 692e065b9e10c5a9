gone_authors AS (
    SELECT author_id, min(seq) AS seq FROM requests SEMI JOIN authors USING (author_id)
    WHERE kind = 'author' GROUP BY author_id
),
gone_readers AS (
    SELECT reader_id, min(seq) AS seq FROM requests SEMI JOIN readers USING (reader_id)
    WHERE kind = 'reader' GROUP BY reader_id
),
gone_books AS (
    SELECT book_id, min(seq) AS seq
    FROM (
        SELECT book_id, seq FROM requests SEMI JOIN books USING (book_id) WHERE kind = 'book'
        UNION ALL SELECT book_id, seq FROM books JOIN gone_authors USING (author_id)
    )
    GROUP BY book_id
),
gone_loans AS (
    SELECT borrowing_id, min(seq) AS seq
    FROM (
        SELECT borrowing_id, seq FROM borrowings JOIN gone_books USING (book_id)
        UNION ALL SELECT borrowing_id, seq FROM borrowings JOIN gone_readers USING (reader_id)
        UNION ALL SELECT borrowing_id, seq FROM borrowings JOIN requests USING (book_id)
            WHERE kind = 'book_loans'
    )
    GROUP BY borrowing_id
)

checked AS (
    SELECT DISTINCT seq, book_id, reader_id,
        CASE
            WHEN NOT EXISTS (FROM books b WHERE b.book_id = c.book_id) THEN 'book_not_found'
            WHEN NOT EXISTS (FROM readers r WHERE r.reader_id = c.reader_id) THEN 'reader_not_found'
            WHEN EXISTS (FROM borrowings l WHERE l.book_id = c.book_id AND NOT l.returned)
                THEN 'already_on_loan'
        END AS refusal
    FROM circulation_log c
    WHERE kind = 'checkout'
),
validated AS (
    SELECT seq, book_id, reader_id,
        CASE
            WHEN refusal IS NOT NULL THEN refusal
            WHEN seq = min(seq) OVER (PARTITION BY book_id, refusal) THEN 'ok'
            ELSE 'already_on_loan'
        END AS status
    FROM checked
)

WITH requests AS (SELECT DISTINCT * FROM delete_requests),
$cascade,
gone_genres AS (
    SELECT genre_id, min(seq) AS seq FROM requests SEMI JOIN genres USING (genre_id)
    WHERE kind = 'genre' GROUP BY genre_id
),
unlinked AS (
    SELECT g.seq
    FROM books JOIN gone_genres g USING (genre_id) LEFT JOIN gone_books b USING (book_id)
    WHERE coalesce(g.seq < b.seq, true)
)
SELECT seq, kind,
    CASE
        WHEN kind IS NULL OR kind NOT IN ('author', 'genre', 'book', 'reader', 'book_loans')
            THEN 'bad_kind'
        WHEN seq IN (SELECT seq FROM gone_authors UNION SELECT seq FROM gone_genres
            UNION SELECT seq FROM gone_books UNION SELECT seq FROM gone_readers
            UNION SELECT seq FROM gone_loans) THEN 'ok'
        ELSE 'not_found'
    END AS status,
    (SELECT count(*) FROM gone_books g WHERE g.seq = r.seq) AS books_removed,
    (SELECT count(*) FROM unlinked g WHERE g.seq = r.seq) AS books_unlinked,
    (SELECT count(*) FROM gone_loans g WHERE g.seq = r.seq) AS loans_removed
FROM requests r

WITH RECURSIVE $growing_parties, $replay,
ever_open AS (
    SELECT opened_at, closed_at, b.book_id IS NOT NULL AND r.reader_id IS NOT NULL AS is_linked,
        greatest(b.since, r.since) AS linked_at
    FROM all_loans l
    LEFT JOIN known_books b ON b.book_id = l.book_id
    LEFT JOIN known_readers r ON r.reader_id = l.reader_id
    WHERE NOT returned
),
out_then AS (
    SELECT m.seq, is_linked AND coalesce(linked_at < m.seq, true) AS is_listed
    FROM search_requests m, ever_open
    WHERE coalesce(opened_at < m.seq, true) AND coalesce(closed_at >= m.seq, true)
)
SELECT seq,
    (SELECT count(*) FROM known_books WHERE coalesce(since < m.seq, true)) AS books,
    (SELECT count(*) FROM authors) + (SELECT count(DISTINCT author_id)
        FROM new_books b JOIN new_authors USING (author_id) WHERE b.seq < m.seq) AS authors,
    (SELECT count(*) FROM known_readers WHERE coalesce(since < m.seq, true)) AS readers,
    (SELECT count(*) FROM genres) + (SELECT count(DISTINCT genre_id)
        FROM new_books b JOIN new_genres USING (genre_id) WHERE b.seq < m.seq) AS genres,
    (SELECT count(*) FROM out_then o WHERE o.seq = m.seq) AS borrowed,
    (SELECT count(*) FROM out_then o WHERE o.seq = m.seq AND is_listed) AS listed_loans,
    (SELECT $mean_pages
        FROM (SELECT pages, NULL AS since FROM books UNION ALL SELECT pages, seq FROM new_books)
        WHERE coalesce(since < m.seq, true)) AS avg_pages
FROM search_requests m

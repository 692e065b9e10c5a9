WITH RECURSIVE $growing_parties, $replay
SELECT 'reader_requests' AS feed, seq, status, reader_id AS row_id
FROM screened_readers LEFT JOIN new_readers USING (seq)
UNION ALL
SELECT 'book_requests', seq, s.status, book_id FROM screened_books s LEFT JOIN new_books USING (seq)
UNION ALL
SELECT 'circulation_log', seq, status, CASE WHEN status = 'ok' THEN borrowing_id END
FROM log_outcomes

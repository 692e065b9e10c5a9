WITH requests AS (
    SELECT DISTINCT *,
        EXISTS (FROM books b WHERE b.book_id = c.book_id) AS has_book,
        EXISTS (FROM readers r WHERE r.reader_id = c.reader_id) AS has_reader
    FROM circulation_log c
    WHERE desk_time IS NOT NULL
)
SELECT date_trunc('hour', desk_time) AS hour_start, count(*) AS requests,
    count(*) FILTER (kind = 'checkout') AS checkouts,
    count(*) FILTER (kind = 'return') AS return_requests,
    count(*) FILTER (kind = 'checkout' AND NOT has_book) AS unknown_books,
    count(*) FILTER (kind = 'checkout' AND has_book AND NOT has_reader) AS unknown_readers
FROM requests
GROUP BY hour_start

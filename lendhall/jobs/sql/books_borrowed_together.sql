WITH edges AS (
    SELECT reader_id, book_id, count(*) OVER (PARTITION BY book_id) AS readers
    FROM borrowings
    WHERE reader_id IS NOT NULL AND book_id IS NOT NULL
    GROUP BY reader_id, book_id
)
SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS shared_readers,
    count(*) / (a.readers + b.readers - count(*)) AS similarity
FROM edges a JOIN edges b ON a.reader_id = b.reader_id AND a.book_id < b.book_id
GROUP BY a.book_id, b.book_id, a.readers, b.readers
HAVING count(*) >= 3

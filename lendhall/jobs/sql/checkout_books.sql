WITH $validated_checkouts
SELECT * FROM borrowings
UNION ALL
SELECT (SELECT coalesce(max(borrowing_id), 0) FROM borrowings) + row_number() OVER (ORDER BY seq),
    book_id, reader_id, DATE '2024-12-01', NULL, false
FROM validated
WHERE status = 'ok'

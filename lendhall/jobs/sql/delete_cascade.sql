WITH requests AS (FROM delete_requests WHERE kind IN ('author', 'book', 'reader')),
$cascade
SELECT 'authors' AS table_name, author_id AS row_id, seq FROM gone_authors
UNION ALL SELECT 'books', book_id, seq FROM gone_books
UNION ALL SELECT 'readers', reader_id, seq FROM gone_readers
UNION ALL SELECT 'borrowings', borrowing_id, seq FROM gone_loans

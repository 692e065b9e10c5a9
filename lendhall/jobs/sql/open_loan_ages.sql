SELECT reader_id, full_name, email, count(*) OVER (PARTITION BY reader_id) AS long_loans,
    (DATE '2024-12-01' - borrow_date)::INT AS oldest_days,
    borrowing_id AS oldest_borrowing_id, title AS oldest_title
FROM borrowings JOIN books USING (book_id) JOIN readers USING (reader_id)
WHERE NOT returned AND DATE '2024-12-01' - borrow_date > 30
QUALIFY row_number() OVER (PARTITION BY reader_id ORDER BY borrow_date, borrowing_id) = 1

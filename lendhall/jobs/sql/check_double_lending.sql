SELECT l.borrowing_id, l.book_id, l.borrow_date, bool_or(NOT e.returned) AS behind_open_loan
FROM borrowings l JOIN borrowings e ON e.book_id = l.book_id
WHERE (e.borrow_date < l.borrow_date
        OR e.borrow_date = l.borrow_date AND e.borrowing_id < l.borrowing_id)
    AND (NOT e.returned OR e.returned AND e.return_date > l.borrow_date)
GROUP BY ALL

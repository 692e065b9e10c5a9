SELECT book_id, title, count(borrowing_id) AS loans, max(borrow_date) AS last_borrowed
FROM books LEFT JOIN borrowings USING (book_id)
GROUP BY book_id, title
HAVING count(*) FILTER (NOT returned OR borrow_date >= DATE '2023-12-01') = 0

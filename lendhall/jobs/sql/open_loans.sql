SELECT borrowing_id, book_id, title, reader_id, full_name AS reader, borrow_date
FROM borrowings JOIN books USING (book_id) JOIN readers USING (reader_id)
WHERE NOT returned

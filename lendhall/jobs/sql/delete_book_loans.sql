SELECT * FROM borrowings ANTI JOIN (FROM delete_requests WHERE kind = 'book_loans') USING (book_id)

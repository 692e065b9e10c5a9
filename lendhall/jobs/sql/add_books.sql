WITH $new_books
SELECT seq, s.status, book_id, author_id, genre_id
FROM screened_books s LEFT JOIN new_books USING (seq)

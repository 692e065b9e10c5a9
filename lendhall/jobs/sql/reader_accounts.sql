SELECT reader_id, full_name, count(borrowing_id) AS loans,
    count(*) FILTER (NOT returned) AS open_loans,
    count(DISTINCT book_id) AS distinct_books,
    max(borrow_date) AS last_borrowed,
    avg(return_date - borrow_date) FILTER (returned AND return_date >= borrow_date) AS mean_days,
    (
        SELECT genre_id FROM borrowings own JOIN books USING (book_id)
        WHERE own.reader_id = readers.reader_id AND genre_id IS NOT NULL
        GROUP BY genre_id ORDER BY count(*) DESC, genre_id LIMIT 1
    ) AS top_genre_id
FROM readers LEFT JOIN borrowings USING (reader_id)
GROUP BY reader_id, full_name

WITH copies AS (
    SELECT *, EXISTS (FROM borrowings l WHERE l.book_id = b.book_id AND NOT l.returned) AS is_out
    FROM books b LEFT JOIN authors USING (author_id)
)
SELECT author_id, title, name AS author, count(*) AS copies, count(*) FILTER (is_out) AS copies_out,
    min(book_id) FILTER (NOT is_out) AS next_book_id
FROM copies
GROUP BY ALL

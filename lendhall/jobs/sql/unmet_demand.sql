WITH RECURSIVE $stored_parties, $replay,
copies AS (
    SELECT book_id, author_id, title,
        min(book_id) OVER work AS work_id, count(*) OVER work AS copies
    FROM books
    WINDOW work AS (PARTITION BY author_id, title)
),
asked AS (SELECT * FROM decided_checkouts JOIN copies USING (book_id)),
unmet AS (
    SELECT a.seq
    FROM asked a
    JOIN copies c USING (work_id)
    JOIN all_loans l ON l.book_id = c.book_id
    WHERE a.status = 'already_on_loan' AND NOT l.returned
        AND coalesce(l.opened_at < a.seq, true) AND coalesce(l.closed_at > a.seq, true)
    GROUP BY a.seq, a.copies
    HAVING count(DISTINCT c.book_id) = a.copies
)
SELECT author_id, title, copies,
    count(*) FILTER (status = 'ok') AS lent,
    count(*) FILTER (status = 'already_on_loan') AS refusals,
    count(u.seq) AS unmet,
    count(DISTINCT reader_id) FILTER (u.seq IS NOT NULL) AS unmet_readers
FROM asked LEFT JOIN unmet u USING (seq)
GROUP BY author_id, title, copies
HAVING refusals > 0

WITH counted AS (
    SELECT genre_id, borrow_date, if(returned, return_date, NULL) AS ended
    FROM borrowings JOIN books USING (book_id) SEMI JOIN genres USING (genre_id)
    WHERE borrow_date IS NOT NULL AND (NOT returned OR returned AND return_date >= borrow_date)
),
calendar AS (
    SELECT unnest(generate_series(min(borrow_date), max(borrow_date), INTERVAL 1 DAY))::DATE
        AS on_date
    FROM counted
),
moves AS (
    SELECT genre_id, on_date,
        (SELECT count(*) FROM counted c WHERE c.genre_id = g.genre_id AND borrow_date = on_date)
            AS lent,
        (SELECT count(*) FROM counted c WHERE c.genre_id = g.genre_id AND ended = on_date)
            AS came_back
    FROM genres g, calendar
)
SELECT *, (sum(lent - came_back) OVER (PARTITION BY genre_id ORDER BY on_date))::BIGINT AS still_out
FROM moves

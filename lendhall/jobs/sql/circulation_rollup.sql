WITH described AS (
    SELECT date_trunc('month', borrow_date)::DATE AS month_start, genres.name AS genre, country,
        returned, reader_id
    FROM borrowings LEFT JOIN books USING (book_id)
    LEFT JOIN authors USING (author_id) LEFT JOIN genres USING (genre_id)
)
SELECT (3 - grouping(month_start) - grouping(genre) - grouping(country))::INT AS depth,
    month_start, genre, country, count(*) AS loans, count(*) FILTER (NOT returned) AS open_loans,
    count(DISTINCT reader_id) AS readers
FROM described
GROUP BY ROLLUP (month_start, genre, country)
HAVING count(*) > 0

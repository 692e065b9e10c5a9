namesake_counts AS (
    SELECT name, country, count(book_id) AS book_count
    FROM authors LEFT JOIN books USING (author_id)
    GROUP BY ALL
)

SELECT genre_id, genres.name AS genre, author_id, authors.name AS author, title, count(*) AS loans,
    (rank() OVER (PARTITION BY genre_id ORDER BY count(*) DESC))::INT AS place
FROM borrowings
JOIN books USING (book_id) JOIN authors USING (author_id) JOIN genres USING (genre_id)
WHERE title IS NOT NULL
GROUP BY genre_id, genre, author_id, author, title
QUALIFY place <= 10

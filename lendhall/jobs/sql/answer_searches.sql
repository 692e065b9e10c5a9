WITH catalogue AS (
    SELECT book_id, title, authors.name AS author, genres.name AS genre, year_published
    FROM books JOIN authors USING (author_id) LEFT JOIN genres USING (genre_id)
)
SELECT seq, book_id, title, author, year_published
FROM search_requests JOIN catalogue ON $search_matches

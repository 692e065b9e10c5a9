SELECT book_id, title, authors.name AS author, genres.name AS genre, year_published
FROM books JOIN authors USING (author_id) JOIN genres USING (genre_id)

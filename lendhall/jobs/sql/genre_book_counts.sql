SELECT *, (SELECT count(*) FROM books WHERE books.genre_id = genres.genre_id) AS book_count
FROM genres

SELECT title, year_published FROM books WHERE genre_id = 2

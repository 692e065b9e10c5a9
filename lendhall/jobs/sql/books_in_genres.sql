SELECT DISTINCT title, year_published FROM books WHERE genre_id IN (2, 7)

SELECT book_id, title, name AS author, year_published
FROM books JOIN authors USING (author_id)
WHERE genre_id IN (SELECT genre_id FROM genres WHERE name = 'Вельдания')

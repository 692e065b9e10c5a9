SELECT book_id, title, year_published
FROM books
WHERE author_id IN (SELECT author_id FROM authors WHERE contains(lower(name), 'вёл'))

SELECT * EXCLUDE (birth_year),
    (SELECT count(*) FROM books WHERE books.author_id = authors.author_id) AS book_count
FROM authors

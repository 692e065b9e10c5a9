WITH $new_books
SELECT book_id, title, author_id, genre_id, year_published, pages FROM new_books

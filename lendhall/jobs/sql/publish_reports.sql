WITH $namesake_counts,
$debuts
SELECT 'book_catalog' AS report, count(*) AS row_count
FROM books SEMI JOIN authors USING (author_id) SEMI JOIN genres USING (genre_id)
UNION ALL SELECT 'list_readers', count(*) FROM readers
UNION ALL SELECT 'genre_book_counts', count(*) FROM genres
UNION ALL SELECT 'author_book_counts', count(*) FROM authors
UNION ALL
SELECT 'open_loans', count(*)
FROM borrowings SEMI JOIN books USING (book_id) SEMI JOIN readers USING (reader_id)
WHERE NOT returned
UNION ALL SELECT 'author_ranking', count(*) FROM namesake_counts
UNION ALL SELECT 'prolific_authors', count(*) FROM namesake_counts WHERE book_count > 1
UNION ALL SELECT 'oldest_books', count(*) FROM debuts
UNION ALL SELECT 'library_stats', 1

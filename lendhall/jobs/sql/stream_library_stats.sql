WITH RECURSIVE $growing_parties, $replay
SELECT
    (SELECT count(*) FROM known_books) AS books,
    (SELECT count(*) FROM authors) + (SELECT count(*) FROM new_authors) AS authors,
    (SELECT count(*) FROM known_readers) AS readers,
    (SELECT count(*) FROM genres) + (SELECT count(*) FROM new_genres) AS genres,
    (SELECT count(*) FROM final_loans WHERE NOT returned) AS borrowed,
    (SELECT $mean_pages FROM (SELECT pages FROM books UNION ALL SELECT pages FROM new_books))
        AS avg_pages

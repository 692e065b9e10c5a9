WITH counted AS (
    SELECT 'book' AS what, pages FROM books
    UNION ALL SELECT 'author', NULL FROM authors
    UNION ALL SELECT 'reader', NULL FROM readers
    UNION ALL SELECT 'genre', NULL FROM genres
    UNION ALL SELECT 'open loan', NULL FROM borrowings WHERE NOT returned
)
SELECT
    count(*) FILTER (what = 'book') AS books,
    count(*) FILTER (what = 'author') AS authors,
    count(*) FILTER (what = 'reader') AS readers,
    count(*) FILTER (what = 'genre') AS genres,
    count(*) FILTER (what = 'open loan') AS borrowed,
    $mean_pages AS avg_pages
FROM counted

WITH gone AS (
    SELECT genre_id FROM delete_requests SEMI JOIN genres USING (genre_id) WHERE kind = 'genre'
)
SELECT * REPLACE (if(genre_id IN (FROM gone), NULL, genre_id) AS genre_id) FROM books

WITH $new_books,
catalogue AS (
    SELECT title, authors.name AS author, genres.name AS genre, NULL::BIGINT AS since
    FROM books JOIN authors USING (author_id) LEFT JOIN genres USING (genre_id)
    UNION ALL SELECT title, author_name, genre_name, seq FROM new_books
)
SELECT seq, kind,
    (SELECT count(*) FROM catalogue WHERE coalesce(since < seq, true) AND $search_matches)
        AS match_count
FROM search_requests

screened_books AS (
    SELECT seq, left(title, 200) AS title, left(author_name, 100) AS author_name,
        left(genre_name, 50) AS genre_name, year_published, pages,
        CASE
            WHEN length(rtrim(title, ' ')) > 200 OR length(rtrim(author_name, ' ')) > 100
                OR length(rtrim(genre_name, ' ')) > 50 THEN 'too_long'
            WHEN title IS NULL OR author_name IS NULL OR genre_name IS NULL THEN 'not_null'
            ELSE 'ok'
        END AS status
    FROM (SELECT DISTINCT * FROM book_requests)
),
new_authors AS (
    SELECT author_name AS name,
        (SELECT coalesce(max(author_id), 0) FROM authors)
            + row_number() OVER (ORDER BY min(seq)) AS author_id
    FROM screened_books ANTI JOIN authors ON author_name = authors.name
    WHERE status = 'ok'
    GROUP BY author_name
),
new_genres AS (
    SELECT genre_name AS name,
        (SELECT coalesce(max(genre_id), 0) FROM genres)
            + row_number() OVER (ORDER BY min(seq)) AS genre_id
    FROM screened_books ANTI JOIN genres ON genre_name = genres.name
    WHERE status = 'ok'
    GROUP BY genre_name
),
new_books AS (
    SELECT *,
        (SELECT coalesce(max(book_id), 0) FROM books) + row_number() OVER (ORDER BY seq) AS book_id,
        coalesce(
            (SELECT min(author_id) FROM authors WHERE name = author_name),
            (SELECT author_id FROM new_authors WHERE name = author_name)) AS author_id,
        coalesce(
            (SELECT min(genre_id) FROM genres WHERE name = genre_name),
            (SELECT genre_id FROM new_genres WHERE name = genre_name)) AS genre_id
    FROM screened_books
    WHERE status = 'ok'
)

WITH asked AS (
    SELECT DISTINCT author_name, regexp_replace(trim(lower(author_name), ' '), ' +', ' ', 'g') AS a
    FROM book_requests ANTI JOIN authors ON author_name = name
    WHERE author_name IS NOT NULL
),
stored AS (
    SELECT author_id, regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS b FROM authors
),
-- DuckDB's edit distance counts bytes, so it only narrows down the pairs to be tried by code point.
near AS MATERIALIZED (
    FROM asked JOIN stored ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
),
candidates AS (
    SELECT author_name, author_id, (a <> b)::INT AS edits
    FROM near
    WHERE list_bool_or([
        left(a, i) = left(b, i) AND (
            substr(a, i + 2) = substr(b, i + 2)
            OR substr(a, i + 1) = substr(b, i + 2)
            OR substr(a, i + 2) = substr(b, i + 1))
        FOR i IN range(length(a) + 1)
    ])
)
SELECT author_name, count(edits) AS candidates,
    first(author_id ORDER BY edits, author_id) AS author_id, min(edits) AS edits
FROM asked LEFT JOIN candidates USING (author_name)
GROUP BY author_name

WITH kept AS (
    SELECT author_id, regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS form,
        if(form <> '', min(author_id) OVER (PARTITION BY form, birth_year, country), author_id)
            AS kept_id,
        (SELECT count(*) FROM books WHERE books.author_id = authors.author_id) AS books_before
    FROM authors
)
SELECT author_id, kept_id, books_before,
    if(author_id = kept_id, sum(books_before) OVER (PARTITION BY kept_id), 0)::BIGINT AS books_after
FROM kept

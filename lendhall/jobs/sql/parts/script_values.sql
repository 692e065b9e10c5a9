listed AS (
    SELECT seq, table_name, coalesce(given_columns, []) AS given,
        CASE WHEN list_contains(given, 'name') THEN name END AS name,
        CASE WHEN list_contains(given, 'country') THEN country END AS country,
        CASE WHEN list_contains(given, 'title') THEN title END AS title,
        CASE WHEN list_contains(given, 'author_id') THEN author_id END AS author_id,
        CASE WHEN list_contains(given, 'genre_id') THEN genre_id END AS genre_id,
        CASE WHEN list_contains(given, 'isbn') THEN isbn END AS isbn,
        CASE WHEN list_contains(given, 'full_name') THEN full_name END AS full_name,
        CASE WHEN list_contains(given, 'email') THEN email END AS email,
        CASE WHEN list_contains(given, 'phone') THEN phone END AS phone,
        CASE WHEN list_contains(given, 'book_id') THEN book_id END AS book_id,
        CASE WHEN list_contains(given, 'reader_id') THEN reader_id END AS reader_id,
        CASE WHEN list_contains(given, 'returned') THEN returned ELSE false END AS returned,
        [
            if(list_contains(given, 'registration_date'), registration_date, '2024-12-01'),
            if(list_contains(given, 'borrow_date'), borrow_date, '2024-12-01'),
            if(list_contains(given, 'return_date'), return_date, NULL)
        ] AS date_texts
    FROM import_rows
),
script_values AS (
    SELECT *,
        [
            if(regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND t >= '0001',
                try_cast(t AS DATE), NULL)
            FOR t IN date_texts
        ] AS dates
    FROM listed
)

known_books AS (SELECT book_id, NULL::BIGINT AS since FROM books),
known_readers AS (SELECT reader_id, NULL::BIGINT AS since FROM readers)

CASE kind
    WHEN 'author' THEN lower(author) LIKE '%' || lower(term) || '%' ESCAPE '\'
    WHEN 'title' THEN title LIKE '%' || term || '%' ESCAPE '\'
    WHEN 'genre' THEN genre = term
END

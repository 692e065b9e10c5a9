SELECT title, name AS author, year_published
FROM books JOIN authors USING (author_id)
WHERE regexp_matches(title, '(?s)те.+ор')

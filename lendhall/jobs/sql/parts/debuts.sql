debuts AS (
    SELECT name, title, year_published
    FROM books JOIN authors USING (author_id)
    QUALIFY year_published = min(year_published) OVER (PARTITION BY author_id)
)

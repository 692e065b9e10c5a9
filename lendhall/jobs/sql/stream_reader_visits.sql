WITH paused AS (
    SELECT *,
        desk_time - lag(desk_time) OVER (PARTITION BY reader_id ORDER BY desk_time, seq) AS pause
    FROM (SELECT DISTINCT * FROM circulation_log)
    WHERE kind = 'checkout' AND reader_id IS NOT NULL AND desk_time IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY reader_id ORDER BY desk_time, seq) AS visit
    FROM paused
)
SELECT reader_id, min(desk_time) AS first_time, max(desk_time) AS last_time, count(*) AS requests,
    count(DISTINCT book_id) AS distinct_books
FROM numbered
GROUP BY reader_id, visit

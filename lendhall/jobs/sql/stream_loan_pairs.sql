WITH requests AS (
    SELECT DISTINCT * FROM circulation_log WHERE borrowing_id IS NOT NULL AND desk_time IS NOT NULL
),
pairs AS (
    SELECT seq, borrowing_id, desk_time AS checkout_time,
        (
            SELECT min(r.desk_time) FROM requests r
            WHERE r.kind = 'return' AND r.borrowing_id = c.borrowing_id
                AND r.desk_time BETWEEN c.desk_time AND c.desk_time + INTERVAL 720 HOUR
        ) AS return_time
    FROM requests c
    WHERE kind = 'checkout'
)
SELECT *,
    CASE
        WHEN return_time IS NOT NULL THEN 'returned'
        WHEN (SELECT max(desk_time) FROM requests) > checkout_time + INTERVAL 720 HOUR THEN 'kept'
        ELSE 'pending'
    END AS outcome
FROM pairs

checked_readers AS (
    SELECT seq, left(full_name, 100) AS full_name, left(email, 100) AS email,
        left(phone, 20) AS phone,
        CASE
            WHEN length(rtrim(full_name, ' ')) > 100 OR length(rtrim(email, ' ')) > 100
                OR length(rtrim(phone, ' ')) > 20 THEN 'too_long'
            WHEN full_name IS NULL THEN 'not_null'
        END AS refusal
    FROM (SELECT DISTINCT * FROM reader_requests)
),
screened_readers AS (
    SELECT *,
        CASE
            WHEN refusal IS NOT NULL THEN refusal
            WHEN email IS NULL THEN 'ok'
            WHEN email IN (SELECT email FROM readers)
                OR seq > min(seq) OVER (PARTITION BY email, refusal) THEN 'unique'
            ELSE 'ok'
        END AS status
    FROM checked_readers
),
new_readers AS (
    SELECT seq,
        (SELECT coalesce(max(reader_id), 0) FROM readers)
            + row_number() OVER (ORDER BY seq) AS reader_id,
        full_name, email, phone, DATE '2024-12-01' AS registration_date
    FROM screened_readers
    WHERE status = 'ok'
)

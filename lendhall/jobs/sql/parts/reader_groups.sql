contacts AS (
    SELECT reader_id, nullif(trim(lower(email), ' '), '') AS email,
        nullif(nullif(regexp_replace(phone, '[^0-9]', '', 'g'), ''), '9990000000000') AS phone
    FROM readers
),
links(reader_id, other_id) AS (
    SELECT a.reader_id, b.reader_id FROM contacts a JOIN contacts b USING (email)
    UNION SELECT a.reader_id, b.reader_id FROM contacts a JOIN contacts b USING (phone)
),
reach(start_id, reader_id) AS (
    SELECT reader_id, reader_id FROM readers
    UNION SELECT start_id, other_id FROM reach JOIN links USING (reader_id)
),
reader_groups AS (
    SELECT start_id AS reader_id, min(reach.reader_id) AS group_id, count(*) AS group_size
    FROM reach
    GROUP BY start_id
)

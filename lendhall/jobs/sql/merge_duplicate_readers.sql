WITH RECURSIVE $reader_groups,
kept AS (
    SELECT reader_id, regexp_replace(trim(lower(full_name), ' '), ' +', ' ', 'g') AS form,
        if(form <> '', min(reader_id) OVER (PARTITION BY form, group_id), reader_id) AS kept_id,
        (SELECT count(*) FROM borrowings l WHERE l.reader_id = readers.reader_id) AS loans_before
    FROM readers JOIN reader_groups USING (reader_id)
)
SELECT reader_id, kept_id, loans_before,
    if(reader_id = kept_id, sum(loans_before) OVER (PARTITION BY kept_id), 0)::BIGINT AS loans_after
FROM kept

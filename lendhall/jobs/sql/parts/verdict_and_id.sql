SELECT seq, table_name, status,
    CASE WHEN status = 'ok' THEN last_id + row_number() OVER (PARTITION BY status ORDER BY seq) END
        AS row_id
FROM (
    SELECT *,
        coalesce(refusal, CASE
            WHEN claim IS NOT NULL
                AND (is_taken OR seq > min(seq) OVER (PARTITION BY claim, refusal))
                THEN 'unique'
            ELSE 'ok'
        END) AS status
    FROM checked JOIN last_ids USING (table_name)
)

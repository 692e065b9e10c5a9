WITH $last_ids
SELECT seq, table_name, last_id + row_number() OVER (PARTITION BY table_name ORDER BY seq) AS row_id
FROM import_rows JOIN last_ids USING (table_name)

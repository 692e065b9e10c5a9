WITH $new_readers
SELECT * FROM readers UNION ALL SELECT * EXCLUDE (seq) FROM new_readers

WITH $new_readers
SELECT s.seq, s.status, n.* EXCLUDE (seq)
FROM screened_readers s LEFT JOIN new_readers n ON n.seq = s.seq

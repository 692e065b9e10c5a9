SELECT seq, r.borrowing_id,
    CASE
        WHEN l.borrowing_id IS NULL THEN 'loan_not_found'
        WHEN NOT l.returned AND seq = min(seq) OVER (PARTITION BY r.borrowing_id) THEN 'ok'
        ELSE 'not_open'
    END AS status,
    CASE WHEN NOT l.returned THEN true ELSE l.returned END AS returned,
    CASE WHEN NOT l.returned THEN DATE '2024-12-01' ELSE l.return_date END AS return_date
FROM (SELECT DISTINCT seq, borrowing_id FROM circulation_log WHERE kind = 'return') r
LEFT JOIN borrowings l ON l.borrowing_id = r.borrowing_id

log AS (SELECT DISTINCT * FROM circulation_log),
checkouts AS (
    SELECT c.*,
        CASE
            WHEN NOT EXISTS (FROM known_books k
                WHERE k.book_id = c.book_id AND coalesce(k.since <= c.seq, true))
                THEN 'book_not_found'
            WHEN NOT EXISTS (FROM known_readers k
                WHERE k.reader_id = c.reader_id AND coalesce(k.since <= c.seq, true))
                THEN 'reader_not_found'
        END AS refusal,
        borrowing_id IS NOT NULL
            AND borrowing_id NOT IN (SELECT borrowing_id FROM borrowings)
            AND seq = min(seq) OVER (PARTITION BY borrowing_id) AS has_usable_id,
        (SELECT min(r.seq) FROM log r
            WHERE r.kind = 'return' AND r.borrowing_id = c.borrowing_id AND r.seq > c.seq)
            AS closed_at
    FROM log c
    WHERE kind = 'checkout'
),
stored_loans AS (
    SELECT b.*,
        (SELECT min(r.seq) FROM log r
            WHERE r.kind = 'return' AND r.borrowing_id = b.borrowing_id AND NOT b.returned)
            AS closed_at
    FROM borrowings b
),
-- The successive spans in which each book is out; 10^20 stands for "forever".
spans(book_id, taken_at, free_at) AS (
    SELECT book_id, -1e20::HUGEINT,
        coalesce(
            (SELECT max(coalesce(s.closed_at, 1e20::HUGEINT)) FROM stored_loans s
                WHERE s.book_id = asked.book_id AND NOT s.returned),
            -1e20::HUGEINT)
    FROM (SELECT DISTINCT book_id FROM checkouts) asked
    UNION ALL
    SELECT book_id, min(seq), arg_min(coalesce(closed_at, 1e20::HUGEINT), seq)
    FROM spans JOIN checkouts USING (book_id)
    WHERE seq > free_at AND refusal IS NULL AND has_usable_id
    GROUP BY book_id
),
decided_checkouts AS (
    SELECT c.*,
        CASE
            WHEN refusal IS NOT NULL THEN refusal
            WHEN EXISTS (FROM spans s
                WHERE s.book_id = c.book_id AND s.taken_at < c.seq AND c.seq < s.free_at)
                THEN 'already_on_loan'
            WHEN borrowing_id IS NULL THEN 'not_null'
            WHEN NOT has_usable_id THEN 'unique'
            ELSE 'ok'
        END AS status
    FROM checkouts c
),
all_loans AS (
    SELECT *, NULL::BIGINT AS opened_at FROM stored_loans
    UNION ALL
    SELECT borrowing_id, book_id, reader_id, on_date, NULL, false, closed_at, seq
    FROM decided_checkouts
    WHERE status = 'ok'
),
final_loans AS (
    SELECT l.borrowing_id, l.book_id, l.reader_id, l.borrow_date,
        CASE WHEN l.closed_at IS NULL THEN l.return_date ELSE r.on_date END AS return_date,
        CASE WHEN l.closed_at IS NULL THEN l.returned ELSE true END AS returned,
        CASE
            WHEN l.opened_at IS NOT NULL THEN 'inserted'
            WHEN l.closed_at IS NOT NULL THEN 'updated'
        END AS change_type
    FROM all_loans l LEFT JOIN log r ON r.seq = l.closed_at
),
log_outcomes AS (
    SELECT log.seq, log.kind, log.borrowing_id,
        CASE
            WHEN log.kind = 'checkout' THEN c.status
            WHEN log.kind IS DISTINCT FROM 'return' THEN 'bad_kind'
            WHEN l.borrowing_id IS NULL OR l.opened_at > log.seq THEN 'loan_not_found'
            WHEN l.closed_at = log.seq THEN 'ok'
            ELSE 'not_open'
        END AS status
    FROM log
    LEFT JOIN decided_checkouts c ON c.seq = log.seq
    LEFT JOIN all_loans l ON l.borrowing_id = log.borrowing_id
)

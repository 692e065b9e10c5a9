WITH members AS (
    SELECT reader_id, date_trunc('month', registration_date)::DATE AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM readers
)
SELECT cohort, date_diff('month', cohort, borrow_date)::INT AS months_since, cohort_size,
    count(DISTINCT reader_id) AS active_readers, active_readers / cohort_size AS active_share
FROM members JOIN borrowings USING (reader_id)
WHERE borrow_date >= cohort
GROUP BY cohort, months_since, cohort_size

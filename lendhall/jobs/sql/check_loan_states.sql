SELECT *
FROM (
    SELECT borrowing_id,
        unnest([
            if(returned IS NULL, 'unknown_state', NULL),
            if(borrow_date IS NULL, 'no_borrow_date', NULL),
            if(NOT returned AND return_date IS NOT NULL, 'open_with_date', NULL),
            if(returned AND return_date IS NULL, 'closed_without_date', NULL),
            if(return_date < borrow_date, 'returned_before_borrowed', NULL),
            if(borrow_date < registration_date, 'before_registration', NULL)
        ]) AS problem
    FROM borrowings LEFT JOIN readers USING (reader_id)
)
WHERE problem IS NOT NULL

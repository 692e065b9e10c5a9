WITH $script_values
SELECT seq, table_name,
    CASE WHEN table_name = 'readers' THEN dates[1] END AS registration_date,
    CASE WHEN table_name = 'borrowings' THEN dates[2] END AS borrow_date,
    CASE WHEN table_name = 'borrowings' THEN returned END AS returned
FROM script_values
WHERE table_name IN ('readers', 'borrowings')

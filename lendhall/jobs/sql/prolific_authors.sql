WITH $namesake_counts
SELECT * FROM namesake_counts WHERE book_count > 1

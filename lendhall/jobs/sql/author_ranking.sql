WITH $namesake_counts
SELECT * FROM namesake_counts

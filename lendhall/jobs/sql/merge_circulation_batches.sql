WITH RECURSIVE $stored_parties, $replay
SELECT * FROM final_loans WHERE change_type IS NOT NULL

WITH RECURSIVE $stored_parties, $replay
SELECT * EXCLUDE (change_type) FROM final_loans

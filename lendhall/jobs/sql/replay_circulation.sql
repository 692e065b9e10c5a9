WITH RECURSIVE $stored_parties, $replay
SELECT * FROM log_outcomes

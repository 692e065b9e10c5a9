WITH RECURSIVE $reader_groups
SELECT * FROM reader_groups

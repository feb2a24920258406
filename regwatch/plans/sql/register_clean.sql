-- The clean register of all CSV snapshots.
SELECT * FROM clean_register

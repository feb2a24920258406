-- Each unit's current register, as read back from its CSV export: identical to the current register.
SELECT * FROM current_register

-- Each unit's current register.
SELECT * FROM current_register

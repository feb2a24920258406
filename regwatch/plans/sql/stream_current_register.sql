-- Each unit's current register: what the register stream holds once every row has landed.
SELECT * FROM current_register

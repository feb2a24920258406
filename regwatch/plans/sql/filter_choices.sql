-- Each unit's distinct divisions and categories, ranked in code-point order.
WITH v AS (
    SELECT DISTINCT unit_id, 'division' AS dimension, division AS value FROM current_register
    UNION
    SELECT DISTINCT unit_id, 'category', category FROM current_register
)
SELECT unit_id, dimension, value,
       row_number() OVER (PARTITION BY unit_id, dimension ORDER BY value) AS rank
FROM v

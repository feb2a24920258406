-- The year with the smallest change per unit, earliest on ties.
SELECT unit_id, year, doc_count, change, pct_change, change < 0 AS is_drop
FROM (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY change, year) AS rn FROM trend_clean) t
WHERE rn = 1

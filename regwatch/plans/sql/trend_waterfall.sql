-- Waterfall steps per unit: opening count, yearly changes, closing count, running level.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY year) AS rn, count(*) OVER (PARTITION BY unit_id) AS cnt
    FROM trend_clean
),
m AS (SELECT *, CASE WHEN rn = 1 THEN 'absolute' WHEN rn = cnt THEN 'total' ELSE 'relative' END AS measure FROM r),
v AS (SELECT *, CASE WHEN measure = 'relative' THEN change ELSE doc_count END AS value FROM m)
SELECT unit_id, year, measure, value,
       CASE WHEN measure = 'relative' AND value > 0 THEN '+' || CAST(value AS VARCHAR) ELSE CAST(value AS VARCHAR) END AS label,
       CAST(sum(CASE WHEN measure <> 'total' THEN value ELSE 0 END)
            OVER (PARTITION BY unit_id ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running
FROM v

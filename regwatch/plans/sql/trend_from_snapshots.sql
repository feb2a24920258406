-- Yearly counts per unit from each year's closing snapshot (greatest as_of, then upload_id).
WITH c AS (SELECT upload_id, count(*) AS records FROM clean_register GROUP BY upload_id),
s AS (SELECT s.upload_id, s.unit_id, s.as_of, c.records FROM snapshots s JOIN c ON c.upload_id = s.upload_id),
y AS (
    SELECT unit_id, CAST(year(as_of) AS BIGINT) AS year,
           arg_max(as_of, (as_of, upload_id)) AS as_of, arg_max(records, (as_of, upload_id)) AS doc_count
    FROM s GROUP BY unit_id, CAST(year(as_of) AS BIGINT)
),
l AS (SELECT *, lag(doc_count) OVER (PARTITION BY unit_id ORDER BY year) AS prev FROM y)
SELECT unit_id, year, as_of, doc_count, coalesce(doc_count - prev, 0) AS change,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 THEN CASE WHEN doc_count = 0 THEN 0.0 END
         ELSE round_even((CAST(doc_count AS DOUBLE) / CAST(prev AS DOUBLE) - 1.0) * 100.0 * 10.0, 0) / 10.0 + 0.0 END AS pct_change
FROM l

-- Supplied yearly counts per unit: usable integer rows, largest count per year, with changes.
WITH w AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160)
        || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197)
        || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
        || chr(8239) || chr(8287) || chr(12288) AS ws
),
t AS (SELECT CAST(unit_id AS BIGINT) AS unit_id, trim(year_text, w.ws) AS y, trim(count_text, w.ws) AS c FROM trend_rows CROSS JOIN w),
ok AS (
    SELECT unit_id, TRY_CAST(y AS BIGINT) AS year, TRY_CAST(c AS BIGINT) AS doc_count FROM t
    WHERE regexp_full_match(y, '-?[0-9]+') AND regexp_full_match(c, '-?[0-9]+')
),
s AS (SELECT unit_id, year, max(doc_count) AS doc_count FROM ok WHERE year IS NOT NULL AND doc_count IS NOT NULL GROUP BY unit_id, year),
l AS (SELECT *, lag(doc_count) OVER (PARTITION BY unit_id ORDER BY year) AS prev FROM s)
SELECT unit_id, year, doc_count, coalesce(doc_count - prev, 0) AS change,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 THEN CASE WHEN doc_count = 0 THEN 0.0 END
         ELSE round_even((CAST(doc_count AS DOUBLE) / CAST(prev AS DOUBLE) - 1.0) * 100.0 * 10.0, 0) / 10.0 + 0.0 END AS pct_change
FROM l

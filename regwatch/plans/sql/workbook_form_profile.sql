-- Per form: sheet rows, register rows, wrong-case prefixes, short and undated rows, trend rows.
WITH w AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160)
        || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197)
        || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
        || chr(8239) || chr(8287) || chr(12288) AS ws
),
g AS (SELECT DISTINCT ON (upload_id, sheet_idx, row_idx) * FROM sheet_rows),
t AS (
    SELECT g.upload_id, trim(g.cells[2], w.ws) AS y, trim(g.cells[3], w.ws) AS c
    FROM g CROSS JOIN w WHERE g.sheet_name = 'TrendProsedur' AND g.row_idx > 0
),
ok AS (
    SELECT upload_id, TRY_CAST(y AS BIGINT) AS year, TRY_CAST(c AS BIGINT) AS doc_count FROM t
    WHERE regexp_full_match(y, '-?[0-9]+') AND regexp_full_match(c, '-?[0-9]+')
      AND TRY_CAST(y AS BIGINT) IS NOT NULL AND TRY_CAST(c AS BIGINT) IS NOT NULL
),
r AS (
    SELECT g.upload_id, g.sheet_idx, g.sheet_name, len(g.cells) AS width,
           trim(g.cells[5], w.ws) AS code,
           split_part(trim(g.cells[86], w.ws), ' ', 1) AS rev_t
    FROM g CROSS JOIN w
),
a AS (
    SELECT upload_id,
           count(*) FILTER (WHERE sheet_idx = 0) AS first_sheet_rows,
           count(*) FILTER (WHERE sheet_idx = 0 AND starts_with(code, 'WB-')) AS register_rows,
           count(*) FILTER (WHERE sheet_idx = 0 AND starts_with(lower(code), 'wb-') AND NOT starts_with(code, 'WB-')) AS wrong_prefix_rows,
           count(*) FILTER (WHERE sheet_idx = 0 AND starts_with(code, 'WB-') AND width < 86) AS short_rows,
           count(*) FILTER (WHERE sheet_idx = 0 AND starts_with(code, 'WB-') AND (CASE
        WHEN regexp_full_match(rev_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(
            split_part(rev_t, '/', 3) || '-' || lpad(split_part(rev_t, '/', 2), 2, '0') || '-'
            || lpad(split_part(rev_t, '/', 1), 2, '0') AS DATE)
        WHEN regexp_full_match(rev_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(
            CAST(CAST(split_part(rev_t, '/', 3) AS INTEGER)
                 + CASE WHEN CAST(split_part(rev_t, '/', 3) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END AS VARCHAR)
            || '-' || lpad(split_part(rev_t, '/', 2), 2, '0') || '-'
            || lpad(split_part(rev_t, '/', 1), 2, '0') AS DATE)
        WHEN regexp_full_match(rev_t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(
            split_part(rev_t, '-', 1) || '-' || lpad(split_part(rev_t, '-', 2), 2, '0') || '-'
            || lpad(split_part(rev_t, '-', 3), 2, '0') AS DATE)
    END) IS NULL) AS undated_rows,
           count(*) FILTER (WHERE sheet_name = 'TrendProsedur') > 0 AS has_trend
    FROM r GROUP BY upload_id
),
tr AS (SELECT upload_id, count(*) AS trend_rows FROM ok GROUP BY upload_id)
SELECT u.upload_id, u.unit_id, u.as_of,
       coalesce(a.first_sheet_rows, 0) AS first_sheet_rows, coalesce(a.register_rows, 0) AS register_rows,
       coalesce(a.wrong_prefix_rows, 0) AS wrong_prefix_rows, coalesce(a.short_rows, 0) AS short_rows,
       coalesce(a.undated_rows, 0) AS undated_rows, coalesce(a.has_trend, false) AS has_trend,
       coalesce(tr.trend_rows, 0) AS trend_rows
FROM uploads u LEFT JOIN a ON a.upload_id = u.upload_id LEFT JOIN tr ON tr.upload_id = u.upload_id
WHERE u.kind = 'xlsx'

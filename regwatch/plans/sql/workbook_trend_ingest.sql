-- Yearly counts from each form's TrendProsedur sheet.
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
)
SELECT ok.upload_id, u.unit_id, ok.year, ok.doc_count FROM ok JOIN uploads u ON u.upload_id = ok.upload_id

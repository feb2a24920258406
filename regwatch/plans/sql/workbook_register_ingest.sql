-- Register records of every form's first sheet, computed against the upload day.
WITH w AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160)
        || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197)
        || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
        || chr(8239) || chr(8287) || chr(12288) AS ws
),
g AS (SELECT DISTINCT ON (upload_id, sheet_idx, row_idx) * FROM sheet_rows),
k AS (
    SELECT g.upload_id, g.row_idx, trim(g.cells[5], w.ws) AS doc_code,
           nullif(trim(g.cells[13], w.ws), '') AS doc_name,
           nullif(trim(g.cells[25], w.ws), '') AS revision,
           nullif(trim(g.cells[69], w.ws), '') AS division,
           g.cells[79] AS eff_cell, g.cells[86] AS rev_cell,
           split_part(trim(g.cells[79], w.ws), ' ', 1) AS eff_t,
           split_part(trim(g.cells[86], w.ws), ' ', 1) AS rev_t,
           trim(g.cells[79], w.ws) AS eff_trim, trim(g.cells[86], w.ws) AS rev_trim
    FROM g CROSS JOIN w
    WHERE g.sheet_idx = 0 AND coalesce(starts_with(trim(g.cells[5], w.ws), 'WB-'), false)
),
p AS (
    SELECT k.*, u.unit_id, u.as_of,
           CASE
        WHEN regexp_full_match(eff_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(
            split_part(eff_t, '/', 3) || '-' || lpad(split_part(eff_t, '/', 2), 2, '0') || '-'
            || lpad(split_part(eff_t, '/', 1), 2, '0') AS DATE)
        WHEN regexp_full_match(eff_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(
            CAST(CAST(split_part(eff_t, '/', 3) AS INTEGER)
                 + CASE WHEN CAST(split_part(eff_t, '/', 3) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END AS VARCHAR)
            || '-' || lpad(split_part(eff_t, '/', 2), 2, '0') || '-'
            || lpad(split_part(eff_t, '/', 1), 2, '0') AS DATE)
        WHEN regexp_full_match(eff_t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(
            split_part(eff_t, '-', 1) || '-' || lpad(split_part(eff_t, '-', 2), 2, '0') || '-'
            || lpad(split_part(eff_t, '-', 3), 2, '0') AS DATE)
    END AS eff_date,
           CASE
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
    END AS rev_date
    FROM k JOIN uploads u ON u.upload_id = k.upload_id
),
d AS (SELECT *, coalesce(date_diff('day', as_of, rev_date), 0) AS days_left FROM p)
SELECT upload_id, unit_id, as_of,
       row_number() OVER (PARTITION BY upload_id ORDER BY row_idx) AS row_no,
       doc_code, doc_name, revision,
       nullif(regexp_extract(doc_code, 'WB-([A-Z]+)-', 1), '') AS category,
       division,
       CASE WHEN eff_cell IS NULL THEN '' WHEN eff_date IS NOT NULL THEN strftime(eff_date, '%d/%m/%Y') ELSE eff_trim END AS effective_text,
       CASE WHEN rev_cell IS NULL THEN '' WHEN rev_date IS NOT NULL THEN strftime(rev_date, '%d/%m/%Y') ELSE rev_trim END AS review_text,
       days_left, CAST(abs(days_left) AS VARCHAR) || CASE WHEN days_left >= 0 THEN ' hari lagi' ELSE ' hari yang lalu' END AS validity_text, CASE WHEN days_left >= 0 THEN 'Berlaku' ELSE 'Tidak Berlaku' END AS status
FROM d

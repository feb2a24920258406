-- Clean records with the raw days, division and category texts that the checks read,
-- and the time each first landed.
-- ws holds the characters with the Unicode White_Space property.
WITH w AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160)
        || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197)
        || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
        || chr(8239) || chr(8287) || chr(12288) AS ws
),
records AS (
    SELECT upload_id, unit_id, as_of, row_no, doc_code, doc_name, revision, category,
           division, effective_text, review_text, days_left_text, validity_text, status,
           min(loaded_at) AS first_loaded
    FROM register_rows
    GROUP BY ALL
),
t AS (
    SELECT r.*,
           trim(r.row_no, w.ws) AS row_no_t,
           trim(r.days_left_text, w.ws) AS days_t,
           split_part(trim(r.effective_text, w.ws), ' ', 1) AS eff_t,
           split_part(trim(r.review_text, w.ws), ' ', 1) AS rev_t,
           w.ws AS ws
    FROM records r CROSS JOIN w
)
SELECT
    CAST(upload_id AS BIGINT) AS upload_id,
    CAST(unit_id AS BIGINT) AS unit_id,
    CAST(as_of AS DATE) AS as_of,
    CASE WHEN regexp_full_match(row_no_t, '-?[0-9]+') THEN TRY_CAST(row_no_t AS BIGINT) END AS row_no,
    trim(doc_code, ws) AS doc_code,
    trim(doc_name, ws) AS doc_name,
    revision,
    trim(coalesce(category, 'Tidak Dikategorikan'), ws) AS category,
    trim(coalesce(division, 'Tidak Diketahui'), ws) AS division,
    effective_text,
    review_text,
    coalesce(TRY_CAST(trunc(TRY_CAST(days_t AS DOUBLE)) AS BIGINT), 0) AS days_left,
    validity_text,
    trim(status, ws) AS status,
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
    END AS effective_date,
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
    END AS review_date,
    days_left_text AS raw_days_text,
    division AS raw_division,
    category AS raw_category,
    first_loaded,
    ws
FROM t

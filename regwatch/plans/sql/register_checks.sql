-- Clean records with one boolean column per register check.
WITH d AS (
    SELECT upload_id, doc_code, count(*) AS n FROM clean_records
    WHERE doc_code IS NOT NULL GROUP BY upload_id, doc_code
)
SELECT c.upload_id, c.unit_id, c.as_of, c.row_no, c.doc_code, c.doc_name, c.days_left, c.status,
       (trim(c.raw_days_text, c.ws) IS NULL OR trim(c.raw_days_text, c.ws) = ''
        OR TRY_CAST(trim(c.raw_days_text, c.ws) AS DOUBLE) IS NULL) AS bad_days,
       c.review_date IS NULL AS bad_review_date,
       c.effective_date IS NULL AS bad_effective_date,
       NOT coalesce(c.status IN ('Berlaku', 'Tidak Berlaku'), false) AS unknown_status,
       coalesce((c.status = 'Berlaku' AND c.days_left < 0) OR (c.status = 'Tidak Berlaku' AND c.days_left >= 0), false) AS status_mismatch,
       coalesce(c.review_date IS NOT NULL AND c.days_left <> date_diff('day', c.as_of, c.review_date), false) AS days_mismatch,
       (trim(c.raw_division, c.ws) IS NULL OR trim(c.raw_division, c.ws) = '') AS no_division,
       (trim(c.raw_category, c.ws) IS NULL OR trim(c.raw_category, c.ws) = '') AS no_category,
       coalesce(d.n > 1, false) AS duplicate_code,
       NOT coalesce(regexp_matches(c.doc_code, '^WB-[A-Z]+-'), false) AS code_format
FROM clean_records c LEFT JOIN d ON d.upload_id = c.upload_id AND d.doc_code = c.doc_code

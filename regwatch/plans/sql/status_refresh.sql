-- The current register with days left, validity text and status recomputed for 2027-01-01.
WITH r AS (
    SELECT *, coalesce(date_diff('day', DATE '2027-01-01', review_date), 0) AS d FROM current_register
)
SELECT upload_id, unit_id, DATE '2027-01-01' AS as_of, row_no, doc_code, doc_name, revision, category, division,
       effective_text, review_text, d AS days_left, CAST(abs(d) AS VARCHAR) || CASE WHEN d >= 0 THEN ' hari lagi' ELSE ' hari yang lalu' END AS validity_text, CASE WHEN d >= 0 THEN 'Berlaku' ELSE 'Tidak Berlaku' END AS status,
       effective_date, review_date
FROM r

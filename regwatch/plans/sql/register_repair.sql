WITH latest AS (SELECT arg_max(upload_id, (as_of, upload_id)) AS upload_id FROM snapshots GROUP BY unit_id),
earlier AS (
    SELECT s.unit_id, s.as_of AS day, s.upload_id AS upload, r.doc_code, r.revision, r.division, r.review_date
    FROM clean_register r JOIN snapshots s ON s.upload_id = r.upload_id
    WHERE s.upload_id NOT IN (SELECT upload_id FROM latest)
),
divisions AS (
    SELECT unit_id, doc_code, first(division ORDER BY day DESC, upload DESC, division) AS division
    FROM earlier WHERE division NOT IN ('', 'Tidak Diketahui') GROUP BY ALL
),
dates AS (
    SELECT unit_id, doc_code, revision, first(review_date ORDER BY day DESC, upload DESC, review_date) AS review_date
    FROM earlier WHERE review_date IS NOT NULL GROUP BY ALL
),
filled AS (
    SELECT c.*,
           CASE WHEN c.division IN ('', 'Tidak Diketahui') THEN coalesce(v.division, c.division) ELSE c.division END AS new_division,
           coalesce(c.review_date, d.review_date) AS new_review,
           coalesce(nullif(regexp_extract(c.doc_code, 'WB-([A-Z]+)-', 1), ''), c.category) AS new_category
    FROM current_register c
    LEFT JOIN divisions v ON v.unit_id = c.unit_id AND v.doc_code = c.doc_code
    LEFT JOIN dates d ON d.unit_id = c.unit_id AND d.doc_code = c.doc_code AND d.revision = c.revision
),
counted AS (SELECT *, coalesce(new_review - as_of, 0) AS new_days FROM filled),
judged AS (
    SELECT *, CASE WHEN lower(status) NOT IN ('', 'berlaku', 'tidak berlaku') THEN status
                   WHEN new_days >= 0 THEN 'Berlaku' ELSE 'Tidak Berlaku' END AS new_status
    FROM counted
)
SELECT upload_id, unit_id, as_of, row_no, doc_code, doc_name, revision, new_category AS category, new_division AS division,
       effective_date, new_review AS review_date, new_days AS days_left, new_status AS status,
       list_filter([
           CASE WHEN new_category IS DISTINCT FROM category THEN 'category' END,
           CASE WHEN new_days IS DISTINCT FROM days_left THEN 'days_left' END,
           CASE WHEN new_division IS DISTINCT FROM division THEN 'division' END,
           CASE WHEN new_review IS DISTINCT FROM review_date THEN 'review_date' END,
           CASE WHEN new_status IS DISTINCT FROM status THEN 'status' END
       ], lambda name: name IS NOT NULL) AS mended
FROM judged

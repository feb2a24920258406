-- Each content of a record with the runs of consecutive snapshots that held it in the same number of records.
WITH ordered AS (
    SELECT upload_id, unit_id, as_of,
           row_number() OVER (PARTITION BY unit_id ORDER BY as_of, upload_id) AS seq,
           count(*) OVER (PARTITION BY unit_id) AS snapshots_of_unit
    FROM snapshots
),
held AS (
    SELECT upload_id, doc_code, doc_name, revision, category, division, effective_date, review_date, status, count(*) AS copies
    FROM clean_register GROUP BY ALL
),
placed AS (
    SELECT o.*, h.* EXCLUDE (upload_id),
           lag(seq) OVER (PARTITION BY unit_id, doc_code, doc_name, revision, category, division, effective_date, review_date, status, copies
                          ORDER BY seq) AS before
    FROM held h JOIN ordered o ON o.upload_id = h.upload_id
),
marked AS (
    SELECT *, sum(CASE WHEN before = seq - 1 THEN 0 ELSE 1 END)
        OVER (PARTITION BY unit_id, doc_code, doc_name, revision, category, division, effective_date, review_date, status, copies
              ORDER BY seq) AS run
    FROM placed
)
SELECT unit_id, doc_code, doc_name, revision, category, division, effective_date, review_date, status, copies,
       arg_min(upload_id, seq) AS from_upload_id, arg_min(as_of, seq) AS from_day,
       arg_max(upload_id, seq) AS to_upload_id, arg_max(as_of, seq) AS to_day,
       max(seq) = max(snapshots_of_unit) AS current
FROM marked
GROUP BY unit_id, doc_code, doc_name, revision, category, division, effective_date, review_date, status, copies, run

-- Per unit and code: first and last seen, snapshots, revisions, last revision, and whether current.
WITH coded AS (SELECT * FROM clean_register WHERE doc_code IS NOT NULL),
per_snap AS (
    SELECT unit_id, doc_code, upload_id, min(as_of) AS f, max(as_of) AS l, max(revision) AS rev
    FROM coded GROUP BY unit_id, doc_code, upload_id
),
life AS (
    SELECT unit_id, doc_code, min(f) AS first_seen, max(l) AS last_seen, count(*) AS snapshots,
           arg_max_null(rev, (l, upload_id)) AS last_revision
    FROM per_snap GROUP BY unit_id, doc_code
),
revs AS (SELECT unit_id, doc_code, count(DISTINCT revision) AS revisions FROM coded GROUP BY unit_id, doc_code),
now AS (SELECT DISTINCT unit_id, doc_code FROM current_register WHERE doc_code IS NOT NULL)
SELECT l.unit_id, l.doc_code, l.first_seen, l.last_seen, l.snapshots, coalesce(r.revisions, 0) AS revisions,
       l.last_revision, (n.doc_code IS NOT NULL) AS current
FROM life l
LEFT JOIN revs r ON r.unit_id = l.unit_id AND r.doc_code = l.doc_code
LEFT JOIN now n ON n.unit_id = l.unit_id AND n.doc_code = l.doc_code

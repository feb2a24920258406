-- Per snapshot pair and unambiguous code: added, removed, renewed, newly expired, revised, retitled.
WITH seq AS (
    SELECT upload_id, unit_id, as_of,
           lag(upload_id) OVER (PARTITION BY unit_id ORDER BY as_of, upload_id) AS prev_upload_id,
           lag(as_of) OVER (PARTITION BY unit_id ORDER BY as_of, upload_id) AS prev_as_of
    FROM snapshots
),
pairs AS (
    SELECT unit_id, prev_upload_id AS old_upload_id, upload_id AS new_upload_id, prev_as_of AS old_as_of, as_of AS new_as_of
    FROM seq WHERE prev_upload_id IS NOT NULL
),
codes AS (
    SELECT upload_id, doc_code, count(*) AS n, min(status) AS status, min(revision) AS revision, min(doc_name) AS doc_name
    FROM clean_register WHERE doc_code IS NOT NULL GROUP BY upload_id, doc_code
),
o AS (
    SELECT p.new_upload_id, c.doc_code, c.n AS old_n, c.status AS old_status, c.revision AS old_revision, c.doc_name AS old_doc_name
    FROM pairs p JOIN codes c ON c.upload_id = p.old_upload_id
),
nw AS (
    SELECT p.new_upload_id, c.doc_code, c.n AS new_n, c.status AS new_status, c.revision AS new_revision, c.doc_name AS new_doc_name
    FROM pairs p JOIN codes c ON c.upload_id = p.new_upload_id
),
b AS (
    SELECT coalesce(o.new_upload_id, nw.new_upload_id) AS new_upload_id, coalesce(o.doc_code, nw.doc_code) AS doc_code,
           o.old_n, nw.new_n, o.old_status, nw.new_status, o.old_revision, nw.new_revision, o.old_doc_name, nw.new_doc_name,
           (coalesce(o.old_n, 0) > 1 OR coalesce(nw.new_n, 0) > 1) AS amb
    FROM o FULL OUTER JOIN nw ON o.new_upload_id = nw.new_upload_id AND o.doc_code = nw.doc_code
),
f AS (
    SELECT new_upload_id, doc_code, old_revision, new_revision,
           (old_n IS NULL AND new_n IS NOT NULL) AS added,
           (old_n IS NOT NULL AND new_n IS NULL) AS removed,
           coalesce(old_n IS NOT NULL AND new_n IS NOT NULL AND old_status = 'Tidak Berlaku' AND new_status = 'Berlaku', false) AS renewed,
           coalesce(old_n IS NOT NULL AND new_n IS NOT NULL AND old_status = 'Berlaku' AND new_status = 'Tidak Berlaku', false) AS newly_expired,
           (old_n IS NOT NULL AND new_n IS NOT NULL AND old_revision IS DISTINCT FROM new_revision) AS revised,
           (old_n IS NOT NULL AND new_n IS NOT NULL AND old_doc_name IS DISTINCT FROM new_doc_name) AS retitled
    FROM b WHERE NOT amb
)
SELECT p.unit_id, f.new_upload_id, p.new_as_of, f.doc_code, f.added, f.removed, f.renewed, f.newly_expired,
       f.revised, f.retitled, f.old_revision, f.new_revision
FROM f JOIN pairs p ON p.new_upload_id = f.new_upload_id
WHERE f.added OR f.removed OR f.renewed OR f.newly_expired OR f.revised OR f.retitled

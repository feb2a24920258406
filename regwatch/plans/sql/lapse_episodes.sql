-- Runs of consecutive snapshots in which a code stayed expired, and whether the next one renewed it.
WITH seq AS (
    SELECT upload_id, unit_id, as_of, row_number() OVER (PARTITION BY unit_id ORDER BY as_of, upload_id) AS seq
    FROM snapshots
),
codes AS (
    SELECT upload_id, doc_code, count(*) AS n,
           count(*) FILTER (WHERE status = 'Tidak Berlaku') AS n_exp,
           count(*) FILTER (WHERE status = 'Berlaku') AS n_val
    FROM clean_register WHERE doc_code IS NOT NULL GROUP BY upload_id, doc_code
),
cs AS (SELECT s.unit_id, c.doc_code, s.seq, s.upload_id, s.as_of, c.n, c.n_exp, c.n_val FROM codes c JOIN seq s ON s.upload_id = c.upload_id),
lapsed AS (
    SELECT *, seq - row_number() OVER (PARTITION BY unit_id, doc_code ORDER BY seq) AS grp FROM cs WHERE n_exp = n
),
ep AS (
    SELECT unit_id, doc_code, grp, arg_min(upload_id, seq) AS start_upload_id, arg_min(as_of, seq) AS start_as_of,
           arg_max(as_of, seq) AS end_as_of, count(*) AS snapshots, max(seq) AS end_seq
    FROM lapsed GROUP BY unit_id, doc_code, grp
)
SELECT e.unit_id, e.doc_code, e.start_upload_id, e.start_as_of, e.end_as_of, e.snapshots,
       (r.as_of IS NOT NULL) AS renewed, r.as_of AS renewed_as_of
FROM ep e LEFT JOIN cs r ON r.unit_id = e.unit_id AND r.doc_code = e.doc_code AND r.seq = e.end_seq + 1 AND r.n_val = r.n

-- Days from a document's last shown review date to the snapshot that first shows a higher revision, per unit and division.
WITH ordered AS (
    SELECT upload_id, unit_id, as_of, row_number() OVER (PARTITION BY unit_id ORDER BY as_of, upload_id) AS seq FROM snapshots
),
shown AS (
    SELECT o.unit_id, o.as_of, o.seq, c.doc_code, c.division, c.review_date, CAST(trim(c.revision) AS INTEGER) AS revision
    FROM clean_register c JOIN ordered o ON o.upload_id = c.upload_id
    WHERE c.doc_code IS NOT NULL AND regexp_full_match(trim(c.revision), '[0-9]{1,9}')
      AND (c.upload_id, c.doc_code) IN (
          SELECT (upload_id, doc_code) FROM clean_register WHERE doc_code IS NOT NULL GROUP BY upload_id, doc_code HAVING count(*) = 1)
),
renewed AS (
    SELECT n.unit_id, n.division,
           date_diff('day', (SELECT arg_max(e.review_date, e.seq) FROM shown e
                             WHERE e.unit_id = n.unit_id AND e.doc_code = n.doc_code AND e.seq < n.seq AND e.review_date IS NOT NULL), n.as_of) AS days
    FROM shown n
    WHERE n.revision > (SELECT max(e.revision) FROM shown e WHERE e.unit_id = n.unit_id AND e.doc_code = n.doc_code AND e.seq < n.seq)
)
SELECT unit_id, division, count(*) AS renewals, count(*) FILTER (WHERE days > 0) AS late,
       CAST(median(days) AS DOUBLE) AS median_days, max(days) AS max_days
FROM renewed WHERE days IS NOT NULL GROUP BY unit_id, division

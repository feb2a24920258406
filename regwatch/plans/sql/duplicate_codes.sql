-- Codes held by two or more records of one snapshot.
SELECT upload_id, doc_code, min(unit_id) AS unit_id, min(as_of) AS as_of,
       count(*) AS records, count(DISTINCT doc_name) AS names,
       list(row_no ORDER BY row_no ASC NULLS LAST) AS row_nos
FROM snapshot_register
WHERE doc_code IS NOT NULL
GROUP BY upload_id, doc_code
HAVING count(*) >= 2

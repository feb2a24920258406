-- Codes that only one of a form and a CSV snapshot of the same unit and day lists.
WITH forms AS (
    SELECT upload_id, unit_id, as_of FROM uploads WHERE kind = 'xlsx' UNION ALL SELECT upload_id, unit_id, as_of FROM paired_uploads
),
blanks AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) AS ws
),
filed AS (
    SELECT upload_id, doc_code, count(*) AS n FROM (
        SELECT DISTINCT g.upload_id, g.row_idx, trim(g.cells[5], b.ws) AS doc_code
        FROM (SELECT * FROM sheet_rows UNION ALL SELECT * FROM paired_sheet_rows) g, blanks b
        WHERE g.sheet_idx = 0 AND starts_with(trim(g.cells[5], b.ws), 'WB-')
    ) GROUP BY upload_id, doc_code
),
listed AS (SELECT upload_id, doc_code, count(*) AS n FROM clean_register GROUP BY upload_id, doc_code),
pairs AS (
    SELECT f.upload_id AS form_upload_id, c.upload_id AS csv_upload_id, f.unit_id, f.as_of
    FROM forms f JOIN uploads c ON c.kind = 'csv' AND c.unit_id = f.unit_id AND c.as_of = f.as_of
    WHERE f.upload_id IN (SELECT upload_id FROM filed) AND c.upload_id IN (SELECT upload_id FROM listed)
)
SELECT p.form_upload_id, p.csv_upload_id, l.doc_code, p.unit_id, p.as_of, 'form' AS missing_from, l.n AS records
FROM pairs p JOIN listed l ON l.upload_id = p.csv_upload_id
WHERE l.doc_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM filed f WHERE f.upload_id = p.form_upload_id AND f.doc_code = l.doc_code)
UNION ALL
SELECT p.form_upload_id, p.csv_upload_id, f.doc_code, p.unit_id, p.as_of, 'csv', f.n
FROM pairs p JOIN filed f ON f.upload_id = p.form_upload_id
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.upload_id = p.csv_upload_id AND l.doc_code = f.doc_code)

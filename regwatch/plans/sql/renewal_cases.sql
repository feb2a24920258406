-- Cases due from the cutoff on and shown before it, with their outcome.
WITH shown AS (
    SELECT s.unit_id, s.upload_id, s.as_of AS day, r.doc_code, r.review_date
    FROM clean_register r JOIN snapshots s ON s.upload_id = r.upload_id
    QUALIFY count(*) OVER (PARTITION BY r.upload_id, r.doc_code) = 1
),
dated AS (SELECT * FROM shown WHERE doc_code IS NOT NULL AND review_date IS NOT NULL),
cases AS (
    SELECT unit_id, doc_code, review_date AS due, min(day) AS first_shown
    FROM dated WHERE day <= review_date GROUP BY ALL
)
SELECT c.unit_id, c.doc_code, c.due, arg_min(d.review_date, (d.day, d.upload_id)) <= c.due AS lapsed
FROM cases c JOIN dated d ON d.unit_id = c.unit_id AND d.doc_code = c.doc_code AND d.day > c.due
WHERE c.due >= DATE '2025-01-01' AND c.first_shown < DATE '2025-01-01'
GROUP BY c.unit_id, c.doc_code, c.due

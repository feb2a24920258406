-- The earliest record calling for each notice.
SELECT unit_id, doc_code, review_date, tier,
       min(first_loaded) AS notified_at,
       arg_min(upload_id, (first_loaded, upload_id)) AS upload_id
FROM (
    SELECT *, CASE WHEN days_left <= 30 THEN 'critical' ELSE 'due_soon' END AS tier
    FROM clean_records
    WHERE status = 'Berlaku' AND days_left <= 90
)
GROUP BY unit_id, doc_code, review_date, tier

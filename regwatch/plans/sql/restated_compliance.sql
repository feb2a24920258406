WITH counts AS (
    SELECT u.upload_id, u.unit_id, u.as_of, u.uploaded_at, count(*) AS total,
           round_even(100.0::DOUBLE * (count(*) FILTER (r.status = 'Berlaku')) / count(*), 1) AS pct
    FROM uploads u
    JOIN (
        SELECT 'csv' AS kind, upload_id, status FROM clean_register
        UNION ALL SELECT 'xlsx', upload_id, status FROM workbook_register_ingest
    ) r ON r.upload_id = u.upload_id AND r.kind = u.kind
    GROUP BY ALL
),
months AS (SELECT last_day(CAST(m AS DATE)) AS month_end FROM generate_series(DATE '2019-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(m)),
now_known AS (
    SELECT unit_id, month_end, arg_max(upload_id, (as_of, upload_id)) AS upload_id
    FROM counts JOIN months ON as_of <= month_end GROUP BY ALL
),
reported AS (
    SELECT unit_id, month_end, arg_max(upload_id, (as_of, upload_id)) AS upload_id
    FROM counts JOIN months ON as_of <= month_end AND uploaded_at < CAST(month_end + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' GROUP BY ALL
)
SELECT n.unit_id, n.month_end, r.upload_id AS reported_upload_id, a.total AS reported_total, a.pct AS reported_pct,
       n.upload_id AS restated_upload_id, b.total AS restated_total, b.pct AS restated_pct
FROM now_known n
LEFT JOIN reported r ON r.unit_id = n.unit_id AND r.month_end = n.month_end
LEFT JOIN counts a ON a.upload_id = r.upload_id
JOIN counts b ON b.upload_id = n.upload_id
WHERE r.upload_id IS DISTINCT FROM n.upload_id

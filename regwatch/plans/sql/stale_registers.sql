-- Units whose latest CSV snapshot with records is more than 90 days old on 2027-01-01.
WITH last_snap AS (
    SELECT unit_id, max(as_of) AS last_as_of FROM uploads
    WHERE kind = 'csv' AND upload_id IN (SELECT DISTINCT upload_id FROM register_rows)
    GROUP BY unit_id
),
last_up AS (SELECT unit_id, max(uploaded_at) AS last_upload_at FROM uploads GROUP BY unit_id)
SELECT u.unit_id, u.unit_name, s.last_as_of, l.last_upload_at,
       date_diff('day', s.last_as_of, DATE '2027-01-01') AS age_days,
       (s.last_as_of IS NULL OR date_diff('day', s.last_as_of, DATE '2027-01-01') > 90) AS stale
FROM units u LEFT JOIN last_snap s ON s.unit_id = u.unit_id LEFT JOIN last_up l ON l.unit_id = u.unit_id

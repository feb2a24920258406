-- Per upload: records, valid, expired and valid within 90 days, once every row has landed.
SELECT upload_id, unit_id, as_of,
       count(*) AS total,
       count(*) FILTER (WHERE status = 'Berlaku') AS valid,
       count(*) FILTER (WHERE status = 'Tidak Berlaku') AS expired,
       count(*) FILTER (WHERE status = 'Berlaku' AND days_left <= 90) AS due_90
FROM snapshot_register
GROUP BY upload_id, unit_id, as_of

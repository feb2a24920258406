-- Welcome-page figures per snapshot over all records.
SELECT upload_id, unit_id, as_of, total, valid, expired, due_90, due_30,
       coalesce(CASE WHEN CAST(total AS DOUBLE) <> 0 THEN round_even(CAST(valid AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END, 0.0) + 0.0 AS pct_valid
FROM (
    SELECT upload_id, unit_id, as_of,
           count(*) AS total,
           count(*) FILTER (WHERE status = 'Berlaku') AS valid,
           count(*) FILTER (WHERE status = 'Tidak Berlaku') AS expired,
           count(*) FILTER (WHERE status = 'Berlaku' AND days_left <= 90) AS due_90,
           count(*) FILTER (WHERE status = 'Berlaku' AND days_left <= 30) AS due_30
    FROM snapshot_register
    GROUP BY upload_id, unit_id, as_of
) k

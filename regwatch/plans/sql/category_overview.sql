-- Welcome-page table per category and snapshot over all records.
SELECT upload_id, unit_id, as_of, category, total, valid, expired,
       coalesce(CASE WHEN CAST(total AS DOUBLE) <> 0 THEN round_even(CAST(valid AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END, 0.0) + 0.0 AS pct_valid,
       row_number() OVER (PARTITION BY upload_id ORDER BY total DESC, category) AS rank
FROM (
    SELECT upload_id, unit_id, as_of, category,
           count(*) AS total,
           count(*) FILTER (WHERE status = 'Berlaku') AS valid,
           count(*) FILTER (WHERE status = 'Tidak Berlaku') AS expired
    FROM snapshot_register
    GROUP BY upload_id, unit_id, as_of, category
) c

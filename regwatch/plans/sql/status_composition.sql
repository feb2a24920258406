-- Count, share and rank of each default status per snapshot.
SELECT upload_id, unit_id, as_of, status, n,
       coalesce(CASE WHEN CAST(sum(n) OVER (PARTITION BY upload_id) AS DOUBLE) <> 0 THEN round_even(CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY upload_id) AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END, 0.0) + 0.0 AS share,
       row_number() OVER (PARTITION BY upload_id ORDER BY n DESC, status <> 'Berlaku') AS rank
FROM (
    SELECT upload_id, unit_id, as_of, status, count(*) AS n
    FROM snapshot_register WHERE status IN ('Berlaku', 'Tidak Berlaku')
    GROUP BY upload_id, unit_id, as_of, status
) c

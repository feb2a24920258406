-- Valid and expired per category and snapshot, ranked by valid.
SELECT upload_id, unit_id, as_of, category, valid, expired,
       row_number() OVER (PARTITION BY upload_id ORDER BY valid DESC, category) AS rank
FROM (
    SELECT upload_id, unit_id, as_of, category,
           count(*) FILTER (WHERE status = 'Berlaku') AS valid,
           count(*) FILTER (WHERE status = 'Tidak Berlaku') AS expired
    FROM snapshot_register WHERE status IN ('Berlaku', 'Tidak Berlaku')
    GROUP BY upload_id, unit_id, as_of, category
) c

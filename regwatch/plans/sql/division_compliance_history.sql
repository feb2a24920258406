-- Percent valid per unit, division and snapshot, with the change since the unit's previous snapshot.
WITH seq AS (
    SELECT upload_id, unit_id, as_of,
           row_number() OVER (PARTITION BY unit_id ORDER BY as_of, upload_id) AS seq,
           lag(upload_id) OVER (PARTITION BY unit_id ORDER BY as_of, upload_id) AS prev_upload_id
    FROM snapshots
),
counts AS (
    SELECT upload_id, division, count(*) AS total, count(*) FILTER (WHERE status = 'Berlaku') AS valid,
           coalesce(CASE WHEN CAST(count(*) AS DOUBLE) <> 0 THEN round_even(CAST(count(*) FILTER (WHERE status = 'Berlaku') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END, 0.0) + 0.0 AS pct_valid
    FROM clean_register WHERE status IN ('Berlaku', 'Tidak Berlaku')
    GROUP BY upload_id, division
),
now AS (SELECT c.*, s.unit_id, s.as_of, s.seq, s.prev_upload_id FROM counts c JOIN seq s ON s.upload_id = c.upload_id),
joined AS (
    SELECT n.*, p.pct_valid AS prev_pct_valid,
           CASE WHEN p.pct_valid IS NOT NULL THEN round_even((n.pct_valid - p.pct_valid) * 10.0, 0) / 10.0 + 0.0 END AS change
    FROM now n LEFT JOIN counts p ON p.upload_id = n.prev_upload_id AND p.division = n.division
)
SELECT unit_id, upload_id, as_of, seq, division, total, valid, pct_valid, prev_pct_valid, change,
       CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' WHEN change = 0 THEN 'flat' END AS direction
FROM joined

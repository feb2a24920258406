-- Flag per snapshot, dimension and value: full, normal or low; has expired.
WITH d AS (
    SELECT upload_id, unit_id, as_of, 'division' AS dimension, division AS value, status FROM snapshot_register WHERE status IN ('Berlaku', 'Tidak Berlaku')
    UNION ALL
    SELECT upload_id, unit_id, as_of, 'category', category, status FROM snapshot_register WHERE status IN ('Berlaku', 'Tidak Berlaku')
),
g AS (
    SELECT upload_id, unit_id, as_of, dimension, value,
           coalesce(CASE WHEN CAST(count(*) AS DOUBLE) <> 0 THEN round_even(CAST(count(*) FILTER (WHERE status = 'Berlaku') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END, 0.0) + 0.0 AS pct_valid,
           count(*) FILTER (WHERE status = 'Tidak Berlaku') > 0 AS has_expired
    FROM d GROUP BY upload_id, unit_id, as_of, dimension, value
)
SELECT upload_id, unit_id, as_of, dimension, value, pct_valid,
       CASE WHEN pct_valid = 100 THEN 'full' WHEN pct_valid < 70 THEN 'low' ELSE 'normal' END AS flag,
       has_expired
FROM g

-- Days left of valid records per snapshot in at most 20 equal-width bins.
WITH v AS (
    SELECT upload_id, unit_id, as_of, days_left,
           min(days_left) OVER (PARTITION BY upload_id) AS lo,
           max(days_left) OVER (PARTITION BY upload_id) AS hi
    FROM snapshot_register WHERE status = 'Berlaku'
),
b AS (
    SELECT *, greatest(CAST(ceil((hi - lo + 1) / 20.0) AS BIGINT), 1) AS width FROM v
)
SELECT upload_id, unit_id, as_of, CAST(floor((days_left - lo) / width) AS BIGINT) AS bin,
       lo + CAST(floor((days_left - lo) / width) AS BIGINT) * width AS lower,
       lo + CAST(floor((days_left - lo) / width) AS BIGINT) * width + width AS upper,
       count(*) AS n
FROM b GROUP BY upload_id, unit_id, as_of, lo, width, CAST(floor((days_left - lo) / width) AS BIGINT)

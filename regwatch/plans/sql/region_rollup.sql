-- Current registers rolled up to regions.
WITH f AS (
    SELECT unit_id, max(as_of) AS as_of,
           count(*) FILTER (WHERE status IN ('Berlaku', 'Tidak Berlaku')) AS total,
           count(*) FILTER (WHERE status = 'Berlaku') AS valid,
           count(*) FILTER (WHERE status = 'Tidak Berlaku') AS expired,
           count(*) FILTER (WHERE status = 'Berlaku' AND days_left <= 90) AS due_soon,
           count(*) FILTER (WHERE status = 'Berlaku' AND days_left <= 30) AS critical
    FROM current_register GROUP BY unit_id
),
g AS (SELECT f.*, u.region FROM f LEFT JOIN units u ON u.unit_id = f.unit_id)
SELECT region, count(*) AS units, CAST(sum(total) AS BIGINT) AS total, CAST(sum(valid) AS BIGINT) AS valid,
       CAST(sum(expired) AS BIGINT) AS expired, CAST(sum(due_soon) AS BIGINT) AS due_soon,
       coalesce(CASE WHEN CAST(sum(total) AS DOUBLE) <> 0 THEN round_even(CAST(sum(valid) AS DOUBLE) / CAST(sum(total) AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END, 0.0) + 0.0 AS pct_valid
FROM g GROUP BY region

-- Per unit with a current register: headline figures, band and rank within its region.
WITH f AS (
    SELECT unit_id, max(as_of) AS as_of,
           count(*) FILTER (WHERE status IN ('Berlaku', 'Tidak Berlaku')) AS total,
           count(*) FILTER (WHERE status = 'Berlaku') AS valid,
           count(*) FILTER (WHERE status = 'Tidak Berlaku') AS expired,
           count(*) FILTER (WHERE status = 'Berlaku' AND days_left <= 90) AS due_soon,
           count(*) FILTER (WHERE status = 'Berlaku' AND days_left <= 30) AS critical
    FROM current_register GROUP BY unit_id
),
g AS (SELECT f.*, u.unit_name, u.region, coalesce(CASE WHEN CAST(f.total AS DOUBLE) <> 0 THEN round_even(CAST(f.valid AS DOUBLE) / CAST(f.total AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END, 0.0) + 0.0 AS pct_valid FROM f LEFT JOIN units u ON u.unit_id = f.unit_id)
SELECT unit_id, unit_name, region, as_of, total, valid, due_soon, critical, pct_valid,
       CASE WHEN pct_valid >= 80 THEN 'on_target' WHEN pct_valid >= 60 THEN 'near' ELSE 'below' END AS band,
       row_number() OVER (PARTITION BY region ORDER BY pct_valid DESC, unit_id) AS region_rank
FROM g

-- Per region and quarter's end: the units' registers in force that day, judged as of it.
WITH quarters AS (
    SELECT CAST(last_day(start + INTERVAL 2 MONTH) AS DATE) AS quarter_end
    FROM generate_series(DATE '2019-01-01', DATE '2026-10-01', INTERVAL 3 MONTH) AS g(start)
),
in_force AS (
    SELECT q.quarter_end, s.unit_id, arg_max(s.upload_id, (s.as_of, s.upload_id)) AS upload_id
    FROM quarters q JOIN snapshots s ON s.as_of <= q.quarter_end GROUP BY q.quarter_end, s.unit_id
),
counted AS (
    SELECT f.quarter_end, u.region, count(DISTINCT f.unit_id) AS units, count(*) AS total,
           count(*) FILTER (WHERE c.review_date IS NULL OR c.review_date >= f.quarter_end) AS valid
    FROM in_force f JOIN clean_register c ON c.upload_id = f.upload_id
    LEFT JOIN (SELECT DISTINCT unit_id, region FROM units) u ON u.unit_id = f.unit_id
    GROUP BY f.quarter_end, u.region
)
SELECT quarter_end, region, units, total, valid, total - valid AS expired,
       round_even(CAST(valid AS DOUBLE) / total * 100.0 * 10.0, 0) / 10.0 AS pct_valid
FROM counted

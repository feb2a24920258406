-- Per CSV upload: raw rows, records, repeats, load days, failures per check and lateness.
WITH per_day AS (
    SELECT upload_id, floor(epoch(loaded_at) / 86400) AS day, count(*) AS n, min(loaded_at) AS first_loaded
    FROM register_rows GROUP BY upload_id, floor(epoch(loaded_at) / 86400)
),
arr AS (
    SELECT upload_id, sum(n) AS raw_rows, count(*) AS loads, min(first_loaded) AS first_loaded
    FROM per_day GROUP BY upload_id
),
chk AS (
    SELECT upload_id, count(*) AS records,
           count(*) FILTER (WHERE bad_days OR bad_review_date OR bad_effective_date OR unknown_status OR status_mismatch OR days_mismatch OR no_division OR no_category OR duplicate_code OR code_format) AS flagged,
           count(*) FILTER (WHERE bad_days) AS bad_days, count(*) FILTER (WHERE bad_review_date) AS bad_review_date, count(*) FILTER (WHERE unknown_status) AS unknown_status, count(*) FILTER (WHERE status_mismatch) AS status_mismatch, count(*) FILTER (WHERE days_mismatch) AS days_mismatch, count(*) FILTER (WHERE duplicate_code) AS duplicate_code
    FROM register_checks GROUP BY upload_id
)
SELECT u.upload_id, u.unit_id, u.as_of,
       CAST(coalesce(a.raw_rows, 0) AS BIGINT) AS raw_rows,
       coalesce(c.records, 0) AS records,
       CAST(coalesce(a.raw_rows, 0) - coalesce(c.records, 0) AS BIGINT) AS repeated_rows,
       coalesce(a.loads, 0) AS loads,
       coalesce(c.flagged, 0) AS flagged,
       coalesce(c.bad_days, 0) AS bad_days, coalesce(c.bad_review_date, 0) AS bad_review_date, coalesce(c.unknown_status, 0) AS unknown_status, coalesce(c.status_mismatch, 0) AS status_mismatch, coalesce(c.days_mismatch, 0) AS days_mismatch, coalesce(c.duplicate_code, 0) AS duplicate_code,
       coalesce(epoch_us(a.first_loaded) - epoch_us(CAST(u.as_of AS TIMESTAMP)) > 86400000000, false) AS late
FROM uploads u LEFT JOIN arr a ON a.upload_id = u.upload_id LEFT JOIN chk c ON c.upload_id = u.upload_id
WHERE u.kind = 'csv'

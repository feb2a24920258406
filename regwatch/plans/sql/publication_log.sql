SELECT upload_id, row_number() OVER days AS version, published_on, added, sum(added) OVER days AS records
FROM (
    SELECT upload_id, CAST(first_loaded AT TIME ZONE 'UTC' AS DATE) AS published_on, count(*) AS added
    FROM clean_records GROUP BY ALL
)
WINDOW days AS (PARTITION BY upload_id ORDER BY published_on)

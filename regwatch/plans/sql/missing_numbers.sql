-- Every number up to the highest of its series, one by one, then joined into runs.
WITH numbers AS (
    SELECT s.unit_id, regexp_extract(doc_code, '(?s)^(.*)-[0-9]{1,9}$', 1) AS series,
           CAST(regexp_extract(doc_code, '-([0-9]{1,9})$', 1) AS BIGINT) AS number,
           max(s.as_of) AS last_seen,
           bool_or(s.upload_id IN (SELECT arg_max(upload_id, (as_of, upload_id)) FROM snapshots GROUP BY unit_id)) AS held
    FROM clean_register r JOIN snapshots s ON s.upload_id = r.upload_id
    WHERE regexp_matches(doc_code, '-[0-9]{1,9}$')
    GROUP BY ALL
),
every AS (
    SELECT unit_id, series, unnest(generate_series(1, highest)) AS number
    FROM (SELECT unit_id, series, max(number) AS highest FROM numbers GROUP BY ALL)
),
missing AS (
    SELECT e.unit_id, e.series, e.number, n.last_seen, CASE WHEN n.number IS NULL THEN 'unused' ELSE 'withdrawn' END AS state
    FROM every e LEFT JOIN numbers n ON n.unit_id = e.unit_id AND n.series = e.series AND n.number = e.number
    WHERE NOT coalesce(n.held, false)
)
SELECT unit_id, series, min(number) AS first_number, max(number) AS last_number, state, max(last_seen) AS last_seen
FROM (SELECT *, number - row_number() OVER (PARTITION BY unit_id, series, state ORDER BY number) AS run FROM missing)
GROUP BY unit_id, series, state, run

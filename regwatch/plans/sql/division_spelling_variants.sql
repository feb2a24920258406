-- Every division spelling with its normalised key, records, units and variants.
WITH per AS (
    SELECT division, count(*) AS records, count(DISTINCT unit_id) AS units FROM clean_register GROUP BY division
),
n AS (
    SELECT *, regexp_replace(
               regexp_replace(
                   trim(regexp_replace(upper(division), '[\t\n\x0B\f\r\x{85}\pZ]+', ' ', 'g'), ' '),
                   ' ?& ?', ' DAN ', 'g'),
               '^DIVISI ', '') AS norm
    FROM per
)
SELECT division, norm, records, units, count(*) OVER (PARTITION BY norm) AS variants FROM n

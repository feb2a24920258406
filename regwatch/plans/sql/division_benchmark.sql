-- The same short division label compared across units.
WITH p AS (
    SELECT replace(replace(replace(division, 'DIVISI ', ''), 'SEKRETARIAT PERUSAHAAN', 'SEKRETARIAT'), 'SATUAN PENGAWASAN INTERNAL', 'SPI') AS label, unit_id, count(*) AS total, count(*) FILTER (WHERE status = 'Berlaku') AS valid
    FROM current_register WHERE status IN ('Berlaku', 'Tidak Berlaku')
    GROUP BY replace(replace(replace(division, 'DIVISI ', ''), 'SEKRETARIAT PERUSAHAAN', 'SEKRETARIAT'), 'SATUAN PENGAWASAN INTERNAL', 'SPI'), unit_id
),
q AS (SELECT *, coalesce(CASE WHEN CAST(total AS DOUBLE) <> 0 THEN round_even(CAST(valid AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END, 0.0) + 0.0 AS unit_pct FROM p)
SELECT label, count(*) AS units, CAST(sum(total) AS BIGINT) AS total, CAST(sum(valid) AS BIGINT) AS valid,
       coalesce(CASE WHEN CAST(sum(total) AS DOUBLE) <> 0 THEN round_even(CAST(sum(valid) AS DOUBLE) / CAST(sum(total) AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END, 0.0) + 0.0 AS pct_valid, min(unit_pct) AS worst_pct, max(unit_pct) AS best_pct
FROM q GROUP BY label

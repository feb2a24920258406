-- Percent valid per snapshot against the 80 percent target.
SELECT upload_id, unit_id, as_of, pct_valid, pct_valid - 80.0 AS gap,
       CASE WHEN pct_valid >= 80 THEN 'on_target' WHEN pct_valid >= 60 THEN 'near' ELSE 'below' END AS band
FROM (
    SELECT upload_id, unit_id, as_of,
           coalesce(CASE WHEN CAST(count(*) FILTER (WHERE status IN ('Berlaku', 'Tidak Berlaku')) AS DOUBLE) <> 0 THEN round_even(CAST(count(*) FILTER (WHERE status = 'Berlaku') AS DOUBLE) / CAST(count(*) FILTER (WHERE status IN ('Berlaku', 'Tidak Berlaku')) AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END, 0.0) + 0.0 AS pct_valid
    FROM snapshot_register
    GROUP BY upload_id, unit_id, as_of
) k

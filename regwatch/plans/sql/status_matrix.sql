-- Division by status per snapshot with percent valid and target band.
SELECT upload_id, unit_id, as_of, division, replace(replace(replace(division, 'DIVISI ', ''), 'SEKRETARIAT PERUSAHAAN', 'SEKRETARIAT'), 'SATUAN PENGAWASAN INTERNAL', 'SPI') AS label, valid, expired,
       coalesce(CASE WHEN CAST(valid + expired AS DOUBLE) <> 0 THEN round_even(CAST(valid AS DOUBLE) / CAST(valid + expired AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END, 0.0) + 0.0 AS pct_valid,
       CASE WHEN coalesce(CASE WHEN CAST(valid + expired AS DOUBLE) <> 0 THEN round_even(CAST(valid AS DOUBLE) / CAST(valid + expired AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END, 0.0) + 0.0 >= 80 THEN 'on_target'
            WHEN coalesce(CASE WHEN CAST(valid + expired AS DOUBLE) <> 0 THEN round_even(CAST(valid AS DOUBLE) / CAST(valid + expired AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END, 0.0) + 0.0 >= 60 THEN 'near' ELSE 'below' END AS band
FROM (
    SELECT upload_id, unit_id, as_of, division,
           count(*) FILTER (WHERE status = 'Berlaku') AS valid,
           count(*) FILTER (WHERE status = 'Tidak Berlaku') AS expired
    FROM snapshot_register WHERE status IN ('Berlaku', 'Tidak Berlaku')
    GROUP BY upload_id, unit_id, as_of, division
) c

-- Valid and expired per division spelling and snapshot.
SELECT upload_id, unit_id, as_of, division, replace(replace(replace(division, 'DIVISI ', ''), 'SEKRETARIAT PERUSAHAAN', 'SEKRETARIAT'), 'SATUAN PENGAWASAN INTERNAL', 'SPI') AS label, valid, expired, valid + expired AS total
FROM (
    SELECT upload_id, unit_id, as_of, division,
           count(*) FILTER (WHERE status = 'Berlaku') AS valid,
           count(*) FILTER (WHERE status = 'Tidak Berlaku') AS expired
    FROM snapshot_register WHERE status IN ('Berlaku', 'Tidak Berlaku')
    GROUP BY upload_id, unit_id, as_of, division
) c

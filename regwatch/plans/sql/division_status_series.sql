-- Zero-filled counts per short label and status per snapshot.
WITH labelled AS (
    SELECT upload_id, unit_id, as_of, replace(replace(replace(division, 'DIVISI ', ''), 'SEKRETARIAT PERUSAHAAN', 'SEKRETARIAT'), 'SATUAN PENGAWASAN INTERNAL', 'SPI') AS label, status
    FROM snapshot_register WHERE status IN ('Berlaku', 'Tidak Berlaku')
),
labels AS (SELECT DISTINCT upload_id, unit_id, as_of, label FROM labelled),
statuses AS (SELECT 'Berlaku' AS status UNION ALL SELECT 'Tidak Berlaku')
SELECT l.upload_id, l.unit_id, l.as_of, l.label, s.status,
       (SELECT count(*) FROM labelled x
        WHERE x.upload_id = l.upload_id AND x.label = l.label AND x.status = s.status) AS n
FROM labels l CROSS JOIN statuses s

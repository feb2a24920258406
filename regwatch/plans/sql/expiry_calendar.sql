-- Dated records per short label and review month per snapshot, zero-filled over observed pairs.
WITH dated AS (
    SELECT upload_id, unit_id, as_of, replace(replace(replace(division, 'DIVISI ', ''), 'SEKRETARIAT PERUSAHAAN', 'SEKRETARIAT'), 'SATUAN PENGAWASAN INTERNAL', 'SPI') AS label, strftime(review_date, '%Y-%m') AS month
    FROM snapshot_register WHERE status IN ('Berlaku', 'Tidak Berlaku') AND review_date IS NOT NULL
),
counts AS (SELECT upload_id, unit_id, as_of, label, month, count(*) AS n FROM dated GROUP BY ALL),
labels AS (SELECT DISTINCT upload_id, label FROM dated),
months AS (SELECT DISTINCT upload_id, unit_id, as_of, month FROM dated)
SELECT m.upload_id, m.unit_id, m.as_of, l.label, m.month,
       strftime(CAST(m.month || '-01' AS DATE), '%b %Y') AS month_label,
       coalesce(c.n, 0) AS n
FROM months m JOIN labels l ON l.upload_id = m.upload_id
LEFT JOIN counts c ON c.upload_id = m.upload_id AND c.label = l.label AND c.month = m.month

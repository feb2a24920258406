-- Expired documents of each current register, longest overdue first.
SELECT unit_id,
       row_number() OVER (PARTITION BY unit_id ORDER BY days_left, doc_code, row_no) AS position,
       doc_code, doc_name, replace(replace(replace(division, 'DIVISI ', ''), 'SEKRETARIAT PERUSAHAAN', 'SEKRETARIAT'), 'SATUAN PENGAWASAN INTERNAL', 'SPI') AS label, days_left, abs(days_left) AS days_overdue
FROM current_register WHERE status = 'Tidak Berlaku'

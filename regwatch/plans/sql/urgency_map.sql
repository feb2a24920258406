-- Valid current-register documents with urgency class and display weight.
SELECT unit_id, doc_code, doc_name, division, replace(replace(replace(division, 'DIVISI ', ''), 'SEKRETARIAT PERUSAHAAN', 'SEKRETARIAT'), 'SATUAN PENGAWASAN INTERNAL', 'SPI') AS label, days_left,
       CASE WHEN days_left <= 30 THEN 'Kritis' WHEN days_left <= 90 THEN 'Segera' ELSE 'Aman' END AS urgency,
       greatest(5.0, least(30.0, CAST(days_left AS DOUBLE) / 30.0)) AS weight
FROM current_register WHERE status = 'Berlaku'

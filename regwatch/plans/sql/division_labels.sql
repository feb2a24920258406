-- Every division spelling with its short label and the spellings sharing the label.
WITH d AS (SELECT division, count(*) AS records FROM clean_register GROUP BY division)
SELECT division, replace(replace(replace(division, 'DIVISI ', ''), 'SEKRETARIAT PERUSAHAAN', 'SEKRETARIAT'), 'SATUAN PENGAWASAN INTERNAL', 'SPI') AS label, records,
       count(*) OVER (PARTITION BY replace(replace(replace(division, 'DIVISI ', ''), 'SEKRETARIAT PERUSAHAAN', 'SEKRETARIAT'), 'SATUAN PENGAWASAN INTERNAL', 'SPI')) AS spellings
FROM d

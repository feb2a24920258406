-- Range, mean and 15 percent band of days left of valid records per division and snapshot.
SELECT upload_id, unit_id, as_of, division, replace(replace(replace(division, 'DIVISI ', ''), 'SEKRETARIAT PERUSAHAAN', 'SEKRETARIAT'), 'SATUAN PENGAWASAN INTERNAL', 'SPI') AS label,
       min_days, max_days, mean_days, CAST(round_even(mean_days, 0) AS BIGINT) AS mean_round,
       mean_days * 0.85 AS band_low, mean_days * 1.15 AS band_high
FROM (
    SELECT upload_id, unit_id, as_of, division,
           min(days_left) AS min_days, max(days_left) AS max_days, avg(days_left) AS mean_days
    FROM snapshot_register WHERE status = 'Berlaku'
    GROUP BY upload_id, unit_id, as_of, division
) c

-- Expired current-register documents per unit and division in overdue buckets.
SELECT unit_id, division, bucket, count(*) AS n
FROM (
    SELECT unit_id, division,
           CASE WHEN -days_left <= 30 THEN '0-30' WHEN -days_left <= 90 THEN '31-90'
                WHEN -days_left <= 180 THEN '91-180' WHEN -days_left <= 365 THEN '181-365' ELSE 'over_365' END AS bucket
    FROM current_register WHERE status = 'Tidak Berlaku'
) b
GROUP BY unit_id, division, bucket

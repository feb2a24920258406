-- Status, days and row classes of every valid or expired current-register record.
SELECT unit_id, row_no, doc_code, status, days_left,
       CASE WHEN status = 'Berlaku' AND days_left > 90 THEN 'ok' WHEN status = 'Berlaku' THEN 'warning' ELSE 'expired' END AS status_class,
       CASE WHEN days_left < 0 THEN 'overdue' WHEN days_left <= 30 THEN 'critical' WHEN days_left <= 90 THEN 'warning' ELSE 'ok' END AS days_class,
       CASE WHEN status = 'Tidak Berlaku' THEN 'expired'
            WHEN status = 'Berlaku' AND days_left <= 30 THEN 'critical'
            WHEN status = 'Berlaku' AND days_left <= 90 THEN 'warning' ELSE 'ok' END AS row_class
FROM current_register WHERE status IN ('Berlaku', 'Tidak Berlaku')

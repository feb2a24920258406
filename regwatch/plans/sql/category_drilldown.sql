-- One category's records in each unit's current register, with the category's totals.
WITH rows AS (SELECT * FROM current_register WHERE status IN ('Berlaku', 'Tidak Berlaku') AND category = 'Tidak Dikategorikan')
SELECT unit_id, row_no, doc_code, doc_name, revision, division, review_text, days_left, status,
       count(*) OVER (PARTITION BY unit_id) AS total,
       count(*) FILTER (WHERE status = 'Berlaku') OVER (PARTITION BY unit_id) AS valid,
       count(*) OVER (PARTITION BY unit_id) - count(*) FILTER (WHERE status = 'Berlaku') OVER (PARTITION BY unit_id) AS not_valid
FROM rows

-- The clean register: one row per distinct raw record, typed and trimmed.
SELECT upload_id, unit_id, as_of, row_no, doc_code, doc_name, revision, category, division,
       effective_text, review_text, days_left, validity_text, status, effective_date, review_date
FROM clean_records

-- Records failing at least one check, with the sorted names of the failed checks.
SELECT upload_id, unit_id, as_of, row_no, doc_code, doc_name, days_left, status,
       list_sort(list_filter([CASE WHEN bad_days THEN 'bad_days' END, CASE WHEN bad_review_date THEN 'bad_review_date' END, CASE WHEN bad_effective_date THEN 'bad_effective_date' END, CASE WHEN unknown_status THEN 'unknown_status' END, CASE WHEN status_mismatch THEN 'status_mismatch' END, CASE WHEN days_mismatch THEN 'days_mismatch' END, CASE WHEN no_division THEN 'no_division' END, CASE WHEN no_category THEN 'no_category' END, CASE WHEN duplicate_code THEN 'duplicate_code' END, CASE WHEN code_format THEN 'code_format' END], lambda x: x IS NOT NULL)) AS reasons
FROM register_checks
WHERE bad_days OR bad_review_date OR bad_effective_date OR unknown_status OR status_mismatch OR days_mismatch OR no_division OR no_category OR duplicate_code OR code_format

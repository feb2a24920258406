-- The current registers' table view after the default filter and search; empty text reads back as missing.
SELECT unit_id, row_no, nullif(doc_code, '') AS doc_code, nullif(doc_name, '') AS doc_name, nullif(revision, '') AS revision,
       nullif(category, '') AS category, nullif(division, '') AS division, nullif(effective_text, '') AS effective_text,
       nullif(review_text, '') AS review_text, days_left, status
FROM current_register
WHERE status IN ('Berlaku', 'Tidak Berlaku')
  AND (regexp_matches(doc_code, '(?i)kalibrasi|pemusnahan') OR regexp_matches(doc_name, '(?i)kalibrasi|pemusnahan'))

-- Clean records whose code or title matches kalibrasi|pemusnahan, ignoring case.
SELECT * FROM clean_register
WHERE coalesce(regexp_matches(doc_code, 'kalibrasi|pemusnahan', 'i'), false)
   OR coalesce(regexp_matches(doc_name, 'kalibrasi|pemusnahan', 'i'), false)

-- Records whose category differs from the category segment of their code.
SELECT upload_id, unit_id, as_of, row_no, doc_code, category, code_category
FROM (
    SELECT *, nullif(regexp_extract(doc_code, 'WB-([A-Z]+)-', 1), '') AS code_category FROM clean_register
) c
WHERE code_category IS NULL OR category IS NULL OR category <> code_category

-- Supplied and derived yearly counts side by side.
SELECT coalesce(s.unit_id, d.unit_id) AS unit_id, coalesce(s.year, d.year) AS year,
       s.doc_count AS supplied, d.doc_count AS derived, s.doc_count - d.doc_count AS diff,
       coalesce(s.doc_count - d.doc_count = 0, false) AS matches
FROM trend_clean s FULL OUTER JOIN trend_from_snapshots d ON d.unit_id = s.unit_id AND d.year = s.year

-- The largest count per unit and the earliest year having it.
SELECT unit_id, arg_max(year, (doc_count, -year)) AS peak_year, max(doc_count) AS peak_count
FROM trend_clean GROUP BY unit_id

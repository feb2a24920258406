-- First and last year per unit, their counts, and the net change.
WITH e AS (
    SELECT unit_id, min(year) AS first_year, arg_min(doc_count, year) AS first_count,
           max(year) AS last_year, arg_max(doc_count, year) AS last_count
    FROM trend_clean GROUP BY unit_id
)
SELECT unit_id, first_year, first_count, last_year, last_count, last_count - first_count AS net,
       CASE WHEN first_count <> 0 THEN
           round_even(CAST(last_count - first_count AS DOUBLE) / CAST(first_count AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 + 0.0
       END AS net_pct
FROM e

-- Least-squares line of count on year per unit with three or more years, projected one year on.
SELECT unit_id, count(*) AS years,
       regr_slope(CAST(doc_count AS DOUBLE), CAST(year AS DOUBLE)) AS slope,
       regr_intercept(CAST(doc_count AS DOUBLE), CAST(year AS DOUBLE)) AS intercept,
       max(year) + 1 AS next_year,
       regr_intercept(CAST(doc_count AS DOUBLE), CAST(year AS DOUBLE))
           + regr_slope(CAST(doc_count AS DOUBLE), CAST(year AS DOUBLE)) * CAST(max(year) + 1 AS DOUBLE) AS forecast
FROM trend_clean GROUP BY unit_id HAVING count(*) >= 3

-- Valid documents due for review in each of the next twelve months per unit and division.
SELECT unit_id, division, strftime(review_date, '%Y-%m') AS month, count(*) AS n
FROM current_register
WHERE status = 'Berlaku' AND review_date IS NOT NULL AND review_date > as_of
  AND review_date < as_of + INTERVAL 12 MONTH
GROUP BY unit_id, division, strftime(review_date, '%Y-%m')

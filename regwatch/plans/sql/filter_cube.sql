SELECT unit_id, division, category, count(*) AS records,
       count(*) FILTER (status = 'Berlaku') AS valid,
       count(*) FILTER (status = 'Tidak Berlaku') AS expired,
       count(*) FILTER (status = 'Berlaku' AND days_left <= 90) AS due_soon,
       count(*) FILTER (status = 'Berlaku' AND days_left <= 30) AS critical,
       coalesce(round_even(100.0::DOUBLE * (count(*) FILTER (status = 'Berlaku')) / nullif(count(*) FILTER (status IN ('Berlaku', 'Tidak Berlaku')), 0), 1), 0) AS pct_valid
FROM current_register
GROUP BY CUBE (unit_id, division, category)

-- Falling and rising years per unit as text.
SELECT unit_id,
       coalesce(string_agg(CAST(year AS VARCHAR), ', ' ORDER BY year) FILTER (WHERE change < 0), chr(8211)) AS falling_years,
       coalesce(string_agg(CAST(year AS VARCHAR), ', ' ORDER BY year) FILTER (WHERE change > 0), chr(8211)) AS rising_years,
       count(*) FILTER (WHERE change < 0) AS n_falling,
       count(*) FILTER (WHERE change > 0) AS n_rising
FROM trend_clean GROUP BY unit_id

-- Year-on-year recap with direction and signed change texts.
SELECT unit_id, year, doc_count, change, pct_change,
       CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' ELSE 'flat' END AS direction,
       printf('%+d', change) AS change_text,
       CASE WHEN pct_change IS NOT NULL THEN printf('%+.1f%%', pct_change + 0.0) END AS pct_text
FROM trend_clean

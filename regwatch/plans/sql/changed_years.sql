-- Only the years whose count changed.
SELECT unit_id, year, doc_count, change, pct_change FROM trend_clean WHERE change <> 0

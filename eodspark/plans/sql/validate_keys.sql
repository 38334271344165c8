-- uses: normalize_strings, backfill_dates, parse_trade_dates
-- Rejection reason per row: missing symbol or date text, unparseable date.
SELECT n.source_file, n.row_index,
    CASE
        WHEN n.symbol IS NULL AND b.timestamp IS NOT NULL AND p.trade_date IS NULL THEN 'MISSING_PK|INVALID_DATE'
        WHEN n.symbol IS NULL OR b.timestamp IS NULL THEN 'MISSING_PK'
        WHEN p.trade_date IS NULL THEN 'INVALID_DATE'
    END AS error_reason
FROM normalize_strings n
JOIN backfill_dates b USING (source_file, row_index)
JOIN parse_trade_dates p USING (source_file, row_index)

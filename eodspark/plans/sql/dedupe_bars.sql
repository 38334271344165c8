-- uses: normalize_strings, parse_trade_dates, validate_keys
-- Within each file, the first valid row per symbol and trade date.
SELECT source_file, min(row_index) AS row_index, n.symbol, p.trade_date
FROM normalize_strings n
JOIN parse_trade_dates p USING (source_file, row_index)
JOIN validate_keys v USING (source_file, row_index)
WHERE v.error_reason IS NULL
GROUP BY source_file, n.symbol, p.trade_date

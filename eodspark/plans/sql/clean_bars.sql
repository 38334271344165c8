-- uses: normalize_strings, coerce_numerics, backfill_dates, parse_trade_dates, validate_keys
-- One cleaned bar per symbol and trade date: the row of the greatest file
-- name, then the lowest row index.
SELECT symbol, series, open, high, low, close, last, prevclose, tottrdqty, tottrdval,
       timestamp, totaltrades, isin, trade_date
FROM (
    SELECT n.symbol, n.series, c.open, c.high, c.low, c.close, c.last, c.prevclose,
           c.tottrdqty, c.tottrdval, b.timestamp, c.totaltrades, n.isin, p.trade_date,
           row_number() OVER (PARTITION BY n.symbol, p.trade_date
                              ORDER BY n.source_file DESC, n.row_index) AS rn
    FROM normalize_strings n
    JOIN coerce_numerics c USING (source_file, row_index)
    JOIN backfill_dates b USING (source_file, row_index)
    JOIN parse_trade_dates p USING (source_file, row_index)
    JOIN validate_keys v USING (source_file, row_index)
    WHERE v.error_reason IS NULL
)
WHERE rn = 1

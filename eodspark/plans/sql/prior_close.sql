-- uses: parse_announcements, clean_bars
-- The close of the latest bar strictly before each ex-date (as-of join).
SELECT a.source_file, a.row_index, a.symbol, a.exec_date,
       b.trade_date AS prior_trade_date, b.close AS prior_close
FROM parse_announcements a
ASOF LEFT JOIN clean_bars b ON a.symbol = b.symbol AND a.exec_date > b.trade_date

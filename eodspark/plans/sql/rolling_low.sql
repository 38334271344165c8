-- uses: clean_bars, rolling_extremes
-- Trailing 52-week minimum of the high column and its earliest date, per bar.
SELECT b.symbol, b.trade_date, b.high, r.week_low_52, r.week_low_52_date
FROM clean_bars b JOIN rolling_extremes r USING (symbol, trade_date)

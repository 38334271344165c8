-- uses: clean_bars, rolling_extremes
-- Trailing 52-week high and its earliest date, per bar.
SELECT b.symbol, b.trade_date, b.high, r.week_high_52, r.week_high_52_date
FROM clean_bars b JOIN rolling_extremes r USING (symbol, trade_date)

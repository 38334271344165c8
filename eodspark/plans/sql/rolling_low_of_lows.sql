-- uses: clean_bars
-- Trailing 52-week minimum of the low column and its earliest date, per bar.
WITH band AS (
    SELECT b.symbol, b.trade_date, b.low AS own_low, o.trade_date AS d, o.low AS l
    FROM clean_bars b
    JOIN clean_bars o ON o.symbol = b.symbol
        AND o.trade_date <= b.trade_date AND o.trade_date >= b.trade_date - 364
),
marked AS (
    SELECT *, min(l) OVER (PARTITION BY symbol, trade_date) AS lo FROM band
)
SELECT symbol, trade_date, any_value(own_low) AS low, min(lo) AS week_low_52,
       min(CASE WHEN l = lo THEN d END) AS week_low_52_date
FROM marked
GROUP BY symbol, trade_date

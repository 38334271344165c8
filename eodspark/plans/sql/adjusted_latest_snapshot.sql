-- uses: universe_bars, cumulative_adjustment_factors
-- The universe on its latest trade date against the 52-week range of
-- back-adjusted prices.
WITH adjusted AS (
    SELECT b.symbol, b.trade_date, b.close * f.adjustment_factor AS close,
           b.high * f.adjustment_factor AS high
    FROM universe_bars b JOIN cumulative_adjustment_factors f USING (symbol, trade_date)
),
band AS (
    SELECT b.symbol, b.trade_date, b.close, o.high
    FROM adjusted b
    JOIN adjusted o ON o.symbol = b.symbol
        AND o.trade_date <= b.trade_date AND o.trade_date >= b.trade_date - 364
    WHERE b.trade_date = (SELECT max(trade_date) FROM universe_bars)
)
SELECT symbol, trade_date, any_value(close) AS close, max(high) AS week_high_52,
       min(high) AS week_low_52
FROM band
GROUP BY symbol, trade_date
ORDER BY symbol

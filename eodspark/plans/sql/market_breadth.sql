-- uses: adjust_prices
-- Rising and falling closes, and new 52-week highs and lows, per trading day.
WITH closes AS (
    SELECT symbol, trade_date, close, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prior
    FROM adjust_prices WHERE close IS NOT NULL
), moves AS (
    SELECT symbol, trade_date,
           CASE WHEN abs(close - prior) <= 1e-9 * greatest(abs(close), abs(prior)) THEN 0 ELSE sign(close - prior) END AS move
    FROM closes WHERE prior IS NOT NULL
), others AS (
    SELECT a.symbol, a.trade_date, any_value(a.high) AS high, max(b.high) AS top, min(b.high) AS bottom
    FROM adjust_prices a JOIN adjust_prices b
      ON a.symbol = b.symbol AND b.trade_date < a.trade_date AND b.trade_date >= a.trade_date - 364
    GROUP BY a.symbol, a.trade_date
)
SELECT p.trade_date, count(*) AS bars,
       count(*) FILTER (m.move > 0) AS advances, count(*) FILTER (m.move < 0) AS declines,
       count(*) FILTER (m.move = 0) AS unchanged,
       count(*) FILTER (o.high - o.top > 1e-9 * greatest(o.high, o.top)) AS new_highs,
       count(*) FILTER (o.bottom - o.high > 1e-9 * greatest(o.high, o.bottom)) AS new_lows
FROM adjust_prices p
LEFT JOIN moves m USING (symbol, trade_date)
LEFT JOIN others o USING (symbol, trade_date)
GROUP BY p.trade_date

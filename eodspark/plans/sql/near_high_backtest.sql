-- uses: adjust_prices
-- Mean four-week return of bars near their 52-week high, and of all bars, per
-- index and day.
WITH members AS (
    SELECT DISTINCT index_code, upper(regexp_replace(symbol, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS symbol
    FROM index_members
), highs AS (
    SELECT symbol, trade_date, close,
           max(high) OVER (PARTITION BY symbol ORDER BY trade_date
                           RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW) AS top
    FROM adjust_prices
), judged AS (
    SELECT h.symbol, h.trade_date, h.close / nullif(h.top, 0) > 0.95 + 1e-9 AS pick,
           e.close / nullif(h.close, 0) - 1 AS gain
    FROM highs h
    ASOF LEFT JOIN (SELECT symbol, trade_date, close FROM adjust_prices WHERE close IS NOT NULL) e
        ON h.symbol = e.symbol AND h.trade_date + 28 <= e.trade_date
)
SELECT index_code, trade_date, count(*) AS members, count(*) FILTER (pick) AS picks,
       avg(gain) FILTER (pick) AS pick_return, avg(gain) AS universe_return
FROM judged JOIN members USING (symbol)
GROUP BY ALL

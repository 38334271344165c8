-- uses: adjust_prices
-- Mean daily return of each index's members at the time, and its compound.
WITH listed AS (
    SELECT index_code, upper(regexp_replace(symbol, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS symbol,
           coalesce(added_on, DATE '0001-01-01') AS added_on
    FROM index_members
), gains AS (
    SELECT symbol, trade_date, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS gain
    FROM adjust_prices WHERE close <> 0
), days AS (
    SELECT index_code, trade_date, count(*) AS members, avg(gain) AS mean_return
    FROM gains g JOIN (SELECT index_code, symbol, min(added_on) AS since FROM listed GROUP BY ALL) m
      ON g.symbol = m.symbol AND g.trade_date >= m.since
    WHERE gain IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY index_code ORDER BY trade_date) AS level
FROM days

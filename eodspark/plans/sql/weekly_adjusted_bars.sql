-- uses: adjust_prices
-- Weekly bars, Monday to Sunday, from back-adjusted daily bars.
SELECT symbol, CAST(date_trunc('week', trade_date) AS DATE) AS week_start,
       first(open ORDER BY trade_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY trade_date) FILTER (close IS NOT NULL) AS close,
       CAST(sum(tottrdqty) AS BIGINT) AS tottrdqty, sum(tottrdval) AS tottrdval,
       CAST(sum(totaltrades) AS BIGINT) AS totaltrades, count(*) AS trading_days
FROM adjust_prices
GROUP BY ALL

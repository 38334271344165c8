-- uses: adjust_prices
-- Moving averages, relative strength index and average true range. Smoothed
-- values are folded anew for every bar from all values up to it.
WITH bars AS (
    SELECT symbol, trade_date, high, low, close, lag(close) OVER d AS prior, row_number() OVER d AS n
    FROM adjust_prices WHERE high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    WINDOW d AS (PARTITION BY symbol ORDER BY trade_date)
), moves AS (
    SELECT *, CASE WHEN abs(close - prior) <= 1e-9 * greatest(abs(close), abs(prior)) THEN 0 ELSE close - prior END AS change,
           greatest(high, prior) - least(low, prior) AS reach
    FROM bars
), listed AS (
    SELECT *, list(greatest(change, 0)) OVER d AS gains, list(greatest(-change, 0)) OVER d AS losses, list(reach) OVER d AS reaches
    FROM moves WINDOW d AS (PARTITION BY symbol ORDER BY trade_date)
), smoothed AS (
    SELECT symbol, trade_date, close, n,
           CASE WHEN n > 14 THEN list_reduce(list_concat([list_avg(gains[2:15])], gains[16:]), lambda s, v: (13 * s + v) / 14) END AS gain,
           CASE WHEN n > 14 THEN list_reduce(list_concat([list_avg(losses[2:15])], losses[16:]), lambda s, v: (13 * s + v) / 14) END AS loss,
           CASE WHEN n > 14 THEN list_reduce(list_concat([list_avg(reaches[2:15])], reaches[16:]), lambda s, v: (13 * s + v) / 14) END AS atr_14
    FROM listed
)
SELECT symbol, trade_date, close,
       CASE WHEN n >= 50 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 49 PRECEDING) END AS sma_50,
       CASE WHEN n >= 200 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 199 PRECEDING) END AS sma_200,
       CASE WHEN gain + loss > 0 THEN 100 * gain / (gain + loss) END AS rsi_14, atr_14
FROM smoothed

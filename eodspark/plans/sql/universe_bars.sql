-- uses: clean_bars, upsert_universe
-- Bars of the universe's symbols without the raw date text.
SELECT symbol, series, open, high, low, close, last, prevclose, tottrdqty, tottrdval,
       totaltrades, isin, trade_date
FROM clean_bars
WHERE symbol IN (SELECT symbol FROM upsert_universe)

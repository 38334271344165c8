-- uses: clean_bars, cumulative_adjustment_factors
-- Bars with their six prices back-adjusted by the cumulative factor.
SELECT b.symbol, b.series, b.open * f.adjustment_factor AS open, b.high * f.adjustment_factor AS high,
       b.low * f.adjustment_factor AS low, b.close * f.adjustment_factor AS close,
       b.last * f.adjustment_factor AS last, b.prevclose * f.adjustment_factor AS prevclose,
       b.tottrdqty, b.tottrdval, b.timestamp, b.totaltrades, b.isin, b.trade_date
FROM clean_bars b JOIN cumulative_adjustment_factors f USING (symbol, trade_date)

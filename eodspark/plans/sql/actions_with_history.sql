-- uses: combine_factors, clean_bars
-- Actions whose symbol has a bar before the ex-date.
SELECT * FROM combine_factors a
WHERE EXISTS (SELECT 1 FROM clean_bars b WHERE b.symbol = a.symbol AND b.trade_date < a.exec_date)

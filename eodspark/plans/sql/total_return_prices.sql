-- uses: clean_bars, cumulative_adjustment_factors, parse_announcements
-- Closes adjusted for logged actions and, in the last column, for dividends.
WITH amounts AS (
    SELECT DISTINCT symbol, exec_date,
           round(list_sum(list_transform(
               regexp_extract_all(purpose, 'DIVIDEND[^0-9/]*R[SE]\.?\s*(\d+(?:\.\d+)?)', 1),
               lambda a: CAST(a AS DOUBLE))), 6) AS paid
    FROM parse_announcements
), dividends AS (
    SELECT symbol, exec_date, sum(paid) AS paid FROM amounts WHERE paid > 0 GROUP BY ALL
), factors AS (
    SELECT d.symbol, d.exec_date, CASE WHEN b.close > d.paid THEN 1 - d.paid / b.close ELSE 1 END AS factor
    FROM dividends d ASOF LEFT JOIN clean_bars b ON d.symbol = b.symbol AND d.exec_date > b.trade_date
), products AS (
    SELECT b.symbol, b.trade_date, coalesce(product(f.factor), 1.0) AS dividend_factor
    FROM clean_bars b LEFT JOIN factors f ON f.symbol = b.symbol AND f.exec_date > b.trade_date
    GROUP BY ALL
)
SELECT symbol, trade_date, close, close * adjustment_factor AS adjusted_close, dividend_factor,
       close * adjustment_factor * dividend_factor AS total_return_close
FROM clean_bars JOIN cumulative_adjustment_factors USING (symbol, trade_date) JOIN products USING (symbol, trade_date)

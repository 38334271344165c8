-- uses: clean_bars
-- Product of the factors of each symbol's later logged actions, per bar.
WITH firsts AS (
    SELECT symbol, exec_date, adjustment_factor AS factor FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, exec_date, action_type
                                     ORDER BY applied_timestamp, log_id) AS rn
        FROM action_log)
    WHERE rn = 1
)
SELECT b.symbol, b.trade_date, coalesce(product(f.factor), 1.0) AS adjustment_factor
FROM clean_bars b
LEFT JOIN firsts f ON f.symbol = b.symbol AND f.exec_date > b.trade_date
GROUP BY b.symbol, b.trade_date

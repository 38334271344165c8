-- uses: adjust_prices, pending_actions
-- Adjusted closes over 20 % away from the one before, with actions in between.
SELECT j.*,
       coalesce((SELECT list_sort(list(DISTINCT l.action_type)) FROM action_log l
                 WHERE l.symbol = j.symbol AND l.exec_date > j.prior_trade_date AND l.exec_date <= j.trade_date),
                []) AS logged_types,
       coalesce((SELECT list_sort(list(DISTINCT p.action_type)) FROM pending_actions p
                 WHERE p.symbol = j.symbol AND p.exec_date > j.prior_trade_date AND p.exec_date <= j.trade_date),
                []) AS pending_types
FROM (
    SELECT symbol, trade_date, lag(trade_date) OVER days AS prior_trade_date,
           lag(close) OVER days AS prior_close, close, close / lag(close) OVER days AS ratio
    FROM adjust_prices
    WHERE close <> 0
    WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
) j
WHERE ratio > 1.2 + 1e-9 OR ratio < 0.8 - 1e-9

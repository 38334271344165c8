-- uses: clean_bars
-- Runs of market trading days (days with any bar) on which a symbol has no
-- bar, between two of its bars.
WITH cal AS (SELECT DISTINCT trade_date FROM clean_bars),
pairs AS (
    SELECT symbol, trade_date AS last_bar_date,
           lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_bar_date
    FROM clean_bars
),
counted AS (
    SELECT p.symbol, p.last_bar_date, p.next_bar_date,
           min(c.trade_date) AS first_missing_date, max(c.trade_date) AS last_missing_date,
           count(*)::INT AS missing_days
    FROM pairs p
    JOIN cal c ON c.trade_date > p.last_bar_date AND c.trade_date < p.next_bar_date
    GROUP BY p.symbol, p.last_bar_date, p.next_bar_date
)
SELECT * FROM counted

-- uses: clean_bars
-- Rolling highs and lows (lows taken over high) for 4, 12, 24 and 52 weeks,
-- written as a band self-join: every bar against the symbol's bars of the
-- previous 364 days; ties go to the earliest date.
WITH band AS (
    SELECT b.symbol, b.trade_date, o.trade_date AS d, o.high AS h,
           b.trade_date - o.trade_date AS age
    FROM clean_bars b
    JOIN clean_bars o ON o.symbol = b.symbol
        AND o.trade_date <= b.trade_date AND o.trade_date >= b.trade_date - 364
),
marked AS (
    SELECT *,
        max(CASE WHEN age <= 28 THEN h END) OVER w AS hi4,
        min(CASE WHEN age <= 28 THEN h END) OVER w AS lo4,
        max(CASE WHEN age <= 84 THEN h END) OVER w AS hi12,
        min(CASE WHEN age <= 84 THEN h END) OVER w AS lo12,
        max(CASE WHEN age <= 168 THEN h END) OVER w AS hi24,
        min(CASE WHEN age <= 168 THEN h END) OVER w AS lo24,
        max(h) OVER w AS hi52,
        min(h) OVER w AS lo52
    FROM band
    WINDOW w AS (PARTITION BY symbol, trade_date)
)
SELECT symbol, trade_date,
    max(hi4) AS week_high_4, min(CASE WHEN age <= 28 AND h = hi4 THEN d END) AS week_high_4_date,
    min(lo4) AS week_low_4, min(CASE WHEN age <= 28 AND h = lo4 THEN d END) AS week_low_4_date,
    max(hi12) AS week_high_12, min(CASE WHEN age <= 84 AND h = hi12 THEN d END) AS week_high_12_date,
    min(lo12) AS week_low_12, min(CASE WHEN age <= 84 AND h = lo12 THEN d END) AS week_low_12_date,
    max(hi24) AS week_high_24, min(CASE WHEN age <= 168 AND h = hi24 THEN d END) AS week_high_24_date,
    min(lo24) AS week_low_24, min(CASE WHEN age <= 168 AND h = lo24 THEN d END) AS week_low_24_date,
    max(hi52) AS week_high_52, min(CASE WHEN h = hi52 THEN d END) AS week_high_52_date,
    min(lo52) AS week_low_52, min(CASE WHEN h = lo52 THEN d END) AS week_low_52_date
FROM marked
GROUP BY symbol, trade_date

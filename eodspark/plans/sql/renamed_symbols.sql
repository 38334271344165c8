-- uses: clean_bars
-- The latest symbol of each security, found by walking all shared identifiers.
WITH RECURSIVE carried AS (
    SELECT DISTINCT symbol, upper(trim(isin)) AS isin FROM clean_bars
    WHERE regexp_full_match(upper(trim(isin)), '[A-Z]{2}[A-Z0-9]{9}[0-9]')
), pairs AS (
    SELECT DISTINCT a.symbol, b.symbol AS other FROM carried a JOIN carried b USING (isin)
), reached AS (
    SELECT DISTINCT symbol, symbol AS other FROM clean_bars
    UNION
    SELECT r.symbol, p.other FROM reached r JOIN pairs p ON r.other = p.symbol
), spans AS (
    SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM clean_bars GROUP BY symbol
), ranked AS (
    SELECT r.symbol, r.other, row_number() OVER (PARTITION BY r.symbol ORDER BY s.last_date DESC, r.other) AS rn
    FROM reached r JOIN spans s ON r.other = s.symbol
)
SELECT s.symbol, r.other AS current_symbol, s.first_date, s.last_date
FROM spans s JOIN ranked r ON r.symbol = s.symbol AND r.rn = 1

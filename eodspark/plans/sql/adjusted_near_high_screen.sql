-- uses: adjusted_latest_snapshot
-- Universe stocks closing above 95% of their back-adjusted 52-week high.
SELECT symbol, close, week_high_52, (close / week_high_52) * 100 AS pct_of_high
FROM adjusted_latest_snapshot
WHERE week_high_52 <> 0 AND close / week_high_52 > 0.95
ORDER BY pct_of_high DESC

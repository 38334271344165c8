-- uses: dedupe_bars, coerce_numerics
-- Figures that differ between one file's version of a bar and the next one's.
WITH versions AS (
    SELECT d.symbol, d.trade_date, d.source_file, f.arrived_at,
           unnest(['open', 'high', 'low', 'close', 'last', 'prevclose', 'tottrdqty', 'tottrdval', 'totaltrades']) AS field,
           unnest([open, high, low, close, last, prevclose, CAST(tottrdqty AS DOUBLE), tottrdval,
                   CAST(totaltrades AS DOUBLE)]) AS new_value
    FROM dedupe_bars d
    JOIN coerce_numerics USING (source_file, row_index)
    LEFT JOIN price_files f ON f.source_file = d.source_file
)
SELECT symbol, trade_date, source_file AS new_file, field, old_file, old_value, new_value
FROM (
    SELECT *, lag(source_file) OVER v AS old_file, lag(new_value) OVER v AS old_value
    FROM versions
    WINDOW v AS (PARTITION BY symbol, trade_date, field ORDER BY arrived_at NULLS FIRST, source_file)
)
WHERE old_file IS NOT NULL AND old_value IS DISTINCT FROM new_value

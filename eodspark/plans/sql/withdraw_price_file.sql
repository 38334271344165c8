-- uses: normalize_strings, coerce_numerics, parse_trade_dates, validate_keys
-- Bars whose best row is in the withdrawn file, with the best row of the others.
WITH valid AS (
    SELECT n.source_file, n.row_index, n.symbol, p.trade_date, c.close, n.source_file = 'history_restated_2021.csv' AS own
    FROM normalize_strings n
    JOIN coerce_numerics c USING (source_file, row_index)
    JOIN parse_trade_dates p USING (source_file, row_index)
    JOIN validate_keys v USING (source_file, row_index)
    WHERE v.error_reason IS NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY source_file DESC, row_index) AS place,
           row_number() OVER (PARTITION BY symbol, trade_date, own ORDER BY source_file DESC, row_index) AS place_of_kind
    FROM valid
)
SELECT a.symbol, a.trade_date, b.source_file AS restored_from, a.close AS old_close, b.close AS new_close
FROM ranked a
LEFT JOIN ranked b ON a.symbol = b.symbol AND a.trade_date = b.trade_date AND NOT b.own AND b.place_of_kind = 1
WHERE a.own AND a.place = 1

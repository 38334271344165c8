-- uses: combine_factors
-- Processing order per symbol: ex-date, then file, then row.
SELECT source_file, row_index, symbol, exec_date,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY exec_date, source_file, row_index) AS INTEGER) AS action_order
FROM combine_factors

-- uses: combine_factors
-- Actions not in the audit log, first of each repeated key.
SELECT source_file, row_index, symbol, exec_date, action_type, action_details, adjustment_factor
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, exec_date, action_type
                                 ORDER BY source_file, row_index) AS rn
    FROM combine_factors a
    WHERE NOT EXISTS (SELECT 1 FROM action_log l WHERE l.symbol = a.symbol
                      AND l.exec_date = a.exec_date AND l.action_type = a.action_type)
)
WHERE rn = 1

-- uses: combine_factors
-- Logged actions against the factors and types announced for the same day.
WITH logged AS (
    SELECT symbol, exec_date, action_type, adjustment_factor AS logged_factor,
           row_number() OVER (PARTITION BY symbol, exec_date, action_type ORDER BY applied_timestamp, log_id) AS rn
    FROM action_log
), compared AS (
    SELECT symbol, exec_date, action_type, logged_factor,
           (SELECT arg_min(c.adjustment_factor, (c.source_file, c.row_index)) FROM combine_factors c
            WHERE c.symbol = l.symbol AND c.exec_date = l.exec_date AND c.action_type = l.action_type) AS expected_factor,
           coalesce((SELECT list_sort(list(DISTINCT c.action_type)) FROM combine_factors c
                     WHERE c.symbol = l.symbol AND c.exec_date = l.exec_date), []) AS announced_types
    FROM logged l WHERE rn = 1
)
SELECT *, CASE WHEN expected_factor IS NULL AND len(announced_types) = 0 THEN 'unannounced'
               WHEN expected_factor IS NULL THEN 'other_type'
               WHEN abs(logged_factor - expected_factor) <= 0.000001 THEN 'confirmed'
               ELSE 'wrong_factor' END AS finding
FROM compared

-- uses: validate_keys
-- Rejected rows per reason and file, per reason, and in total; an unreadable
-- .csv file counts once as CSV_READ_ERROR.
WITH rejected AS (
    SELECT error_reason, source_file FROM validate_keys WHERE error_reason IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'CSV_READ_ERROR', source_file FROM price_files
    WHERE header_line IS NULL AND lower(source_file) LIKE '%.csv'
)
SELECT error_reason, source_file, count(*)::BIGINT AS rejected_rows
FROM rejected
GROUP BY ROLLUP (error_reason, source_file)

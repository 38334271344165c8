-- .csv files (any case) named in either table and not in the trimmed ledger.
SELECT source_file FROM (
    SELECT source_file FROM price_files WHERE lower(source_file) LIKE '%.csv'
    UNION
    SELECT source_file FROM price_rows WHERE lower(source_file) LIKE '%.csv'
)
WHERE source_file NOT IN (
    SELECT regexp_replace(source_file, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')
    FROM loaded_files
)

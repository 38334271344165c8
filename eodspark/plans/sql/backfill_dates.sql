-- uses: normalize_strings
-- Missing trade-date text filled from a valid YYYYMMDD_ file-name prefix.
SELECT source_file, row_index,
    CASE WHEN timestamp IS NULL AND regexp_matches(source_file, '^[0-9]{8}_')
         THEN upper(strftime(try_strptime(substr(source_file, 1, 8), '%Y%m%d'), '%d-%b-%Y'))
         ELSE timestamp END AS timestamp
FROM normalize_strings

-- Header check of readable .csv files: expected names missing, unexpected extras.
WITH h AS (
    SELECT source_file,
        list_filter(list_transform(string_split(header_line, ','),
            lambda x: upper(regexp_replace(x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'))), lambda x: x <> '') AS names
    FROM price_files
    WHERE lower(source_file) LIKE '%.csv' AND header_line IS NOT NULL
)
SELECT source_file,
    list_filter(['SYMBOL', 'SERIES', 'OPEN', 'HIGH', 'LOW', 'CLOSE', 'LAST', 'PREVCLOSE', 'TOTTRDQTY',
                 'TOTTRDVAL', 'TIMESTAMP', 'TOTALTRADES', 'ISIN'], lambda e: NOT list_contains(names, e)) AS missing_columns,
    list_filter(list_filter(names, lambda x, i: list_position(names, x) = i),
        lambda x: NOT list_contains(['SYMBOL', 'SERIES', 'OPEN', 'HIGH', 'LOW', 'CLOSE', 'LAST', 'PREVCLOSE', 'TOTTRDQTY',
                                'TOTTRDVAL', 'TIMESTAMP', 'TOTALTRADES', 'ISIN'], x)) AS extra_columns
FROM h

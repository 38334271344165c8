-- uses: backfill_dates
-- Trade date from mixed-format text: day serials, then month-name forms
-- (four- then two-digit years, optionally with a time), then numeric forms.
SELECT source_file, row_index,
    CASE
        WHEN timestamp IS NULL OR timestamp = '' THEN NULL
        WHEN regexp_full_match(timestamp, '[0-9]+(\.0+)?') THEN
            CASE WHEN TRY_CAST(split_part(timestamp, '.', 1) AS BIGINT) BETWEEN 1 AND 60000
                 THEN DATE '1899-12-30' + CAST(split_part(timestamp, '.', 1) AS INTEGER) END
        ELSE COALESCE(
            CASE WHEN regexp_full_match(timestamp, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
                 THEN CAST(try_strptime(timestamp, '%d-%b-%Y') AS DATE) END,
            CASE WHEN regexp_full_match(timestamp, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
                 THEN CAST(try_strptime(timestamp, '%d-%b-%y') AS DATE) END,
            CASE WHEN regexp_full_match(timestamp, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN CAST(try_strptime(timestamp, '%d-%b-%Y %H:%M:%S') AS DATE) END,
            CASE WHEN regexp_full_match(timestamp, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN CAST(try_strptime(timestamp, '%d-%b-%y %H:%M:%S') AS DATE) END,
            CASE WHEN regexp_full_match(timestamp, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN CAST(try_strptime(timestamp, '%d/%m/%Y') AS DATE) END,
            CASE WHEN regexp_full_match(timestamp, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                 THEN CAST(try_strptime(timestamp, '%d-%m-%Y') AS DATE) END,
            CASE WHEN regexp_full_match(timestamp, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                 THEN CAST(try_strptime(timestamp, '%d.%m.%Y') AS DATE) END,
            CASE WHEN regexp_full_match(timestamp, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}')
                 THEN CAST(try_strptime(timestamp, '%d %b %Y') AS DATE) END,
            CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN CAST(try_strptime(timestamp, '%Y-%m-%d') AS DATE) END)
    END AS trade_date
FROM backfill_dates

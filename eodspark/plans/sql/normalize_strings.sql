-- Price rows of readable .csv files with every field stripped of surrounding
-- white space and upper-cased (timestamp only stripped); empty and NAN are null.
WITH unreadable AS (
    SELECT source_file FROM price_files
    WHERE header_line IS NULL AND lower(source_file) LIKE '%.csv'
),
stripped AS (
    SELECT source_file, row_index,
        upper(regexp_replace(symbol, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS symbol,
        upper(regexp_replace(series, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS series,
        upper(regexp_replace(open, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS open,
        upper(regexp_replace(high, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS high,
        upper(regexp_replace(low, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS low,
        upper(regexp_replace(close, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS close,
        upper(regexp_replace(last, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS last,
        upper(regexp_replace(prevclose, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS prevclose,
        upper(regexp_replace(tottrdqty, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS tottrdqty,
        upper(regexp_replace(tottrdval, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS tottrdval,
        regexp_replace(timestamp, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS timestamp,
        upper(regexp_replace(totaltrades, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS totaltrades,
        upper(regexp_replace(isin, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS isin
    FROM price_rows
    WHERE lower(source_file) LIKE '%.csv'
      AND source_file NOT IN (SELECT source_file FROM unreadable)
)
SELECT source_file, row_index,
    CASE WHEN upper(symbol) IN ('', 'NAN') THEN NULL ELSE symbol END AS symbol,
    CASE WHEN upper(series) IN ('', 'NAN') THEN NULL ELSE series END AS series,
    CASE WHEN upper(open) IN ('', 'NAN') THEN NULL ELSE open END AS open,
    CASE WHEN upper(high) IN ('', 'NAN') THEN NULL ELSE high END AS high,
    CASE WHEN upper(low) IN ('', 'NAN') THEN NULL ELSE low END AS low,
    CASE WHEN upper(close) IN ('', 'NAN') THEN NULL ELSE close END AS close,
    CASE WHEN upper(last) IN ('', 'NAN') THEN NULL ELSE last END AS last,
    CASE WHEN upper(prevclose) IN ('', 'NAN') THEN NULL ELSE prevclose END AS prevclose,
    CASE WHEN upper(tottrdqty) IN ('', 'NAN') THEN NULL ELSE tottrdqty END AS tottrdqty,
    CASE WHEN upper(tottrdval) IN ('', 'NAN') THEN NULL ELSE tottrdval END AS tottrdval,
    CASE WHEN upper(timestamp) IN ('', 'NAN') THEN NULL ELSE timestamp END AS timestamp,
    CASE WHEN upper(totaltrades) IN ('', 'NAN') THEN NULL ELSE totaltrades END AS totaltrades,
    CASE WHEN upper(isin) IN ('', 'NAN') THEN NULL ELSE isin END AS isin
FROM stripped

-- Announcement lines with an ex-date; symbol trimmed and upper-cased.
SELECT source_file, row_index,
       upper(regexp_replace(symbol, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS symbol,
       purpose, ex_date
FROM announcements
WHERE ex_date IS NOT NULL

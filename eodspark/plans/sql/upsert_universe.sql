-- Members of the LARGE50 index, trimmed and upper-cased, each once.
SELECT DISTINCT upper(regexp_replace(symbol, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS symbol
FROM index_members
WHERE index_code = 'LARGE50'
  AND regexp_replace(symbol, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') <> ''

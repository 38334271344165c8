-- uses: read_announcements
-- Purposes normalised; ex-dates of the form d-MON-yyyy only.
SELECT source_file, row_index, symbol, purpose, exec_date FROM (
    SELECT source_file, row_index, symbol,
        upper(regexp_replace(purpose, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS purpose,
        CASE WHEN regexp_full_match(regexp_replace(ex_date, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'),
                                    '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
             THEN CAST(try_strptime(regexp_replace(ex_date, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'),
                                    '%d-%b-%Y') AS DATE) END AS exec_date
    FROM read_announcements
)
WHERE symbol IS NOT NULL AND symbol <> '' AND exec_date IS NOT NULL

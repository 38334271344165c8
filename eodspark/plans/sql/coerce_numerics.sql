-- uses: normalize_strings
-- The nine numeric fields parsed leniently: commas and spaces removed, then a
-- plain decimal number or null; counts must be whole.
WITH compact AS (
    SELECT source_file, row_index,
        replace(replace(open, ',', ''), ' ', '') AS open,
        replace(replace(high, ',', ''), ' ', '') AS high,
        replace(replace(low, ',', ''), ' ', '') AS low,
        replace(replace(close, ',', ''), ' ', '') AS close,
        replace(replace(last, ',', ''), ' ', '') AS last,
        replace(replace(prevclose, ',', ''), ' ', '') AS prevclose,
        replace(replace(tottrdqty, ',', ''), ' ', '') AS tottrdqty,
        replace(replace(tottrdval, ',', ''), ' ', '') AS tottrdval,
        replace(replace(totaltrades, ',', ''), ' ', '') AS totaltrades
    FROM normalize_strings
)
SELECT source_file, row_index,
    CASE WHEN regexp_full_match(open, '-?[0-9]+(\.[0-9]+)?') THEN CAST(open AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(high, '-?[0-9]+(\.[0-9]+)?') THEN CAST(high AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(low, '-?[0-9]+(\.[0-9]+)?') THEN CAST(low AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(close, '-?[0-9]+(\.[0-9]+)?') THEN CAST(close AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(last, '-?[0-9]+(\.[0-9]+)?') THEN CAST(last AS DOUBLE) END AS last,
    CASE WHEN regexp_full_match(prevclose, '-?[0-9]+(\.[0-9]+)?') THEN CAST(prevclose AS DOUBLE) END AS prevclose,
    CASE WHEN regexp_full_match(tottrdqty, '-?[0-9]+(\.0+)?') THEN TRY_CAST(split_part(tottrdqty, '.', 1) AS BIGINT) END AS tottrdqty,
    CASE WHEN regexp_full_match(tottrdval, '-?[0-9]+(\.[0-9]+)?') THEN CAST(tottrdval AS DOUBLE) END AS tottrdval,
    CASE WHEN regexp_full_match(totaltrades, '-?[0-9]+(\.0+)?') THEN TRY_CAST(split_part(totaltrades, '.', 1) AS BIGINT) END AS totaltrades
FROM compact

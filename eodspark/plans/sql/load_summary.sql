-- uses: validate_keys, dedupe_bars
-- Rows read, kept, rejected and dropped as repeats per file, plus a total row.
WITH per_file AS (
    SELECT v.source_file,
           count(*) AS rows_read,
           count(*) FILTER (WHERE v.error_reason IS NOT NULL) AS rows_rejected,
           count(d.row_index) AS rows_kept
    FROM validate_keys v
    LEFT JOIN dedupe_bars d USING (source_file, row_index)
    GROUP BY v.source_file
)
SELECT source_file, rows_read, rows_kept, rows_rejected,
       rows_read - rows_kept - rows_rejected AS rows_duplicate
FROM per_file
UNION ALL
SELECT NULL, sum(rows_read)::BIGINT, sum(rows_kept)::BIGINT, sum(rows_rejected)::BIGINT,
       sum(rows_read - rows_kept - rows_rejected)::BIGINT
FROM per_file

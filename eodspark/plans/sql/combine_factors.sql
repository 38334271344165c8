-- uses: parse_announcements, prior_close
-- Split, bonus, simple and blended rights factors combined per announcement,
-- with type and details; announcements without effect are dropped.
WITH p AS (
    SELECT a.source_file, a.row_index, a.symbol, a.exec_date, a.purpose, c.prior_close AS c
    FROM parse_announcements a JOIN prior_close c USING (source_file, row_index)
),
f AS (
    SELECT *,
        CASE WHEN purpose LIKE '%FACE VALUE SPLIT%' THEN TRY_CAST(NULLIF(regexp_extract(purpose, 'R[SE]\.?\s*(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) END AS split_old,
        CASE WHEN purpose LIKE '%FACE VALUE SPLIT%' THEN TRY_CAST(NULLIF(regexp_extract(purpose, 'TO\s+R[SE]\.?\s*(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) END AS split_new,
        CASE WHEN regexp_matches(purpose, 'BONUS(?:\s+DEBENTURES)?\s+(\d+)\s*:\s*(\d+)') THEN CAST(regexp_extract(purpose, 'BONUS(?:\s+DEBENTURES)?\s+(\d+)\s*:\s*(\d+)', 1) AS BIGINT) END AS bonus_new,
        CASE WHEN regexp_matches(purpose, 'BONUS(?:\s+DEBENTURES)?\s+(\d+)\s*:\s*(\d+)') THEN CAST(regexp_extract(purpose, 'BONUS(?:\s+DEBENTURES)?\s+(\d+)\s*:\s*(\d+)', 2) AS BIGINT) END AS bonus_old,
        CASE WHEN purpose LIKE '%RIGHTS%' AND regexp_matches(purpose, 'RIGHTS(?:-EQ)?\s*(\d+)\s*:\s*(\d+)') THEN CAST(regexp_extract(purpose, 'RIGHTS(?:-EQ)?\s*(\d+)\s*:\s*(\d+)', 1) AS BIGINT) END AS r_new,
        CASE WHEN purpose LIKE '%RIGHTS%' AND regexp_matches(purpose, 'RIGHTS(?:-EQ)?\s*(\d+)\s*:\s*(\d+)') THEN CAST(regexp_extract(purpose, 'RIGHTS(?:-EQ)?\s*(\d+)\s*:\s*(\d+)', 2) AS BIGINT) END AS r_old,
        CASE WHEN purpose LIKE '%RIGHTS%' THEN TRY_CAST(NULLIF(regexp_extract(purpose, 'R[SE]\.?\s*(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) END AS r_price,
        regexp_extract_all(purpose, '(\d+):(\d+).*?@.*?RS\s*(\d+(?:\.\d+)?)', 1) AS leg_new,
        regexp_extract_all(purpose, '(\d+):(\d+).*?@.*?RS\s*(\d+(?:\.\d+)?)', 2) AS leg_old,
        regexp_extract_all(purpose, '(\d+):(\d+).*?@.*?RS\s*(\d+(?:\.\d+)?)', 3) AS leg_price
    FROM p
),
s AS (
    SELECT *,
        CASE WHEN purpose NOT LIKE '%RIGHTS%' THEN NULL
             WHEN c IS NULL THEN 'no_history'
             WHEN r_new IS NULL OR r_old IS NULL OR r_price IS NULL THEN 'blended'
             WHEN r_price = 0 OR c = 0 OR r_old + r_new = 0 THEN 'zero'
             ELSE 'simple' END AS status
    FROM f
),
g AS (
    SELECT *,
        CASE WHEN split_old <> 0 THEN split_new / split_old END AS split_factor,
        CASE WHEN bonus_old + bonus_new <> 0 THEN bonus_old / (bonus_old + bonus_new) END AS bonus_factor,
        CASE WHEN status = 'simple' THEN (c * r_old + r_price * r_new) / ((r_old + r_new) * c) END AS rights_factor,
        CASE WHEN status <> 'blended' OR len(leg_new) = 0 THEN NULL
             WHEN c = 0 OR list_contains(list_transform(leg_old, lambda o: CAST(o AS BIGINT)), 0) THEN 1.0
             ELSE (c + list_sum(list_transform(range(1, len(leg_new) + 1),
                        lambda i: CAST(leg_new[i] AS DOUBLE) / CAST(leg_old[i] AS DOUBLE) * CAST(leg_price[i] AS DOUBLE))))
                  / ((list_sum(list_transform(range(1, len(leg_new) + 1),
                        lambda i: CAST(leg_new[i] AS DOUBLE) / CAST(leg_old[i] AS DOUBLE))) + 1.0) * c)
        END AS blended_factor
    FROM s
),
h AS (
    SELECT *,
        1.0 * coalesce(split_factor, 1.0) * coalesce(bonus_factor, 1.0)
            * coalesce(rights_factor, 1.0) * coalesce(blended_factor, 1.0) AS adjustment_factor
    FROM g
    WHERE coalesce(status NOT IN ('no_history', 'zero'), true)
      AND coalesce(split_old <> 0, true)
      AND coalesce(bonus_old + bonus_new <> 0, true)
      AND (split_factor IS NOT NULL OR bonus_factor IS NOT NULL
           OR rights_factor IS NOT NULL OR blended_factor IS NOT NULL)
)
SELECT source_file, row_index, symbol, exec_date,
    concat_ws(' & ',
        CASE WHEN split_factor IS NOT NULL THEN 'Face Split' END,
        CASE WHEN bonus_factor IS NOT NULL THEN 'Bonus' END,
        CASE WHEN rights_factor IS NOT NULL THEN 'Rights' END,
        CASE WHEN blended_factor IS NOT NULL THEN 'Blended Rights' END) AS action_type,
    concat_ws(', ',
        CASE WHEN split_factor IS NOT NULL THEN 'Face Split: ' || CAST(split_old AS VARCHAR) || ':' || CAST(split_new AS VARCHAR) END,
        CASE WHEN bonus_factor IS NOT NULL THEN 'Bonus: ' || bonus_new || ':' || bonus_old END,
        CASE WHEN rights_factor IS NOT NULL THEN 'Rights: ' || r_new || ':' || r_old || ' (based on close price ' || CAST(c AS VARCHAR) || ')' END,
        CASE WHEN blended_factor IS NOT NULL THEN 'Blended Rights: '
            || array_to_string(list_transform(range(1, len(leg_new) + 1),
                   lambda i: CAST(CAST(leg_new[i] AS BIGINT) AS VARCHAR) || ':' || CAST(CAST(leg_old[i] AS BIGINT) AS VARCHAR)
                        || ' at ' || CAST(CAST(leg_price[i] AS DOUBLE) AS VARCHAR)), ', ')
            || ' (based on close price ' || CAST(c AS VARCHAR) || ')' END) AS action_details,
    adjustment_factor
FROM h
WHERE adjustment_factor <> 0 AND abs(adjustment_factor - 1.0) >= 1e-9

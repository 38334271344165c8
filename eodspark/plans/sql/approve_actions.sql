-- uses: pending_actions
-- Pending actions whose latest answers are all a plain y.
WITH latest AS (
    SELECT symbol, exec_date, action_type,
           bool_and(lower(regexp_replace(answer, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) = 'y') AS yes
    FROM (
        SELECT *, max(answered_at) OVER (PARTITION BY symbol, exec_date, action_type) AS last_at
        FROM approvals
    )
    WHERE answered_at = last_at
    GROUP BY symbol, exec_date, action_type
)
SELECT p.* FROM pending_actions p
JOIN latest l USING (symbol, exec_date, action_type)
WHERE l.yes

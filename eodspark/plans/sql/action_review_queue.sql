-- uses: pending_actions
-- Pending actions with the decision of their latest answers, if any.
WITH latest AS (
    SELECT symbol, exec_date, action_type, any_value(last_at) AS answered_at,
           bool_and(lower(regexp_replace(answer, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) = 'y') AS yes
    FROM (
        SELECT *, max(answered_at) OVER (PARTITION BY symbol, exec_date, action_type) AS last_at
        FROM approvals
    )
    WHERE answered_at = last_at
    GROUP BY symbol, exec_date, action_type
)
SELECT p.*,
       CASE WHEN l.yes IS NULL THEN 'unanswered' WHEN l.yes THEN 'approved' ELSE 'declined' END
           AS review_status,
       l.answered_at
FROM pending_actions p
LEFT JOIN latest l USING (symbol, exec_date, action_type)
ORDER BY p.symbol, p.action_order

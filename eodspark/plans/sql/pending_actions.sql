-- uses: unapplied_actions, actions_with_history, order_actions
-- Actions awaiting review, with their processing order.
SELECT u.*, o.action_order
FROM unapplied_actions u
JOIN order_actions o USING (source_file, row_index)
WHERE (u.source_file, u.row_index) IN (SELECT (source_file, row_index) FROM actions_with_history)

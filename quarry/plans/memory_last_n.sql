-- The last five episode events of each session, oldest first.
WITH e AS (
  SELECT session_id, asked_at, step_no, turn_id, 0 AS ord, 'user' AS role, user_question AS message FROM agent_turns
  UNION ALL
  SELECT session_id, asked_at, step_no, turn_id, 1, 'metaagent',
         CASE WHEN next_route = 'FINISH' THEN answer WHEN next_route = 'QUESTION' THEN question ELSE task END
  FROM agent_turns
),
s AS (
  SELECT session_id, role, message,
         ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY asked_at, step_no, turn_id, ord) AS seq,
         COUNT(*) OVER (PARTITION BY session_id) AS total
  FROM e
)
SELECT session_id, CAST(seq - GREATEST(total - 5, 0) AS INTEGER) AS pos, seq, role, message
FROM s WHERE seq > total - 5

-- Two episode events per routed step, numbered per session.
WITH e AS (
  SELECT session_id, asked_at, step_no, turn_id, 0 AS ord, 'user' AS role, user_question AS message FROM agent_turns
  UNION ALL
  SELECT session_id, asked_at, step_no, turn_id, 1, 'metaagent',
         CASE WHEN next_route = 'FINISH' THEN answer WHEN next_route = 'QUESTION' THEN question ELSE task END
  FROM agent_turns
)
SELECT session_id,
       ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY asked_at, step_no, turn_id, ord) AS seq,
       role, message, turn_id
FROM e

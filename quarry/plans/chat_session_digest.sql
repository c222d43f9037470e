-- Every event numbered within its session and role, every question by its last step.
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, question_id ORDER BY step_no DESC, asked_at DESC, turn_id DESC) AS r
  FROM agent_turns
),
q AS (
  SELECT session_id, count(*) FILTER (WHERE r = 1) AS questions,
         count(*) FILTER (WHERE r = 1 AND next_route = 'FINISH') AS answered,
         count(*) FILTER (WHERE r = 1 AND next_route = 'QUESTION') AS asked_back,
         count(*) FILTER (WHERE r = 1 AND next_route NOT IN ('FINISH', 'QUESTION')) AS unfinished,
         min(asked_at) AS first_at, max(asked_at) AS last_at
  FROM s GROUP BY session_id
),
m AS (
  SELECT session_id, user_question AS u,
         CASE next_route WHEN 'FINISH' THEN answer WHEN 'QUESTION' THEN question ELSE task END AS a,
         row_number() OVER (PARTITION BY session_id ORDER BY asked_at DESC, step_no DESC, turn_id DESC) AS n
  FROM agent_turns
)
SELECT q.*, (SELECT list(u ORDER BY n DESC) FROM m WHERE m.session_id = q.session_id AND n <= 5) AS last_user,
       (SELECT list(a ORDER BY n DESC) FROM m WHERE m.session_id = q.session_id AND n <= 5) AS last_agent
FROM q

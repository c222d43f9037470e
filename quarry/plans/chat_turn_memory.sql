-- The memory side of a chat batch: each question's exchange (first step's time
-- and question, last step's reply) with the recall and history blocks of its
-- first step, as in memory_context.sql.
WITH q AS (SELECT turn_id, session_id, question_embedding AS qv FROM agent_turns WHERE step_no = 1),
c AS (
  SELECT q.turn_id, m.id AS memory_id, m.message,
         CASE WHEN qv IS NULL OR m.embedding IS NULL OR len(qv) <> len(m.embedding) THEN NULL
              ELSE sqrt(list_sum(list_transform(range(1, len(qv) + 1),
                                                lambda i: (CAST(qv[i] AS DOUBLE) - CAST(m.embedding[i] AS DOUBLE)) ** 2))) END AS distance
  FROM q JOIN memory_store m ON q.session_id = m.session_id
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY turn_id ORDER BY round(distance, 12) ASC NULLS LAST, memory_id) AS rank FROM c),
kept AS (
  SELECT turn_id, string_agg(message, chr(10) ORDER BY rank) AS semantic_block
  FROM r WHERE rank <= 5 AND distance IS NOT NULL AND distance <= 0.25 GROUP BY turn_id
),
ev AS (
  SELECT session_id, asked_at, step_no, turn_id, 0 AS ord, 'user' AS role, user_question AS message FROM agent_turns
  UNION ALL
  SELECT session_id, asked_at, step_no, turn_id, 1, 'metaagent',
         CASE WHEN next_route = 'FINISH' THEN answer WHEN next_route = 'QUESTION' THEN question ELSE task END
  FROM agent_turns
),
e AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY asked_at, step_no, turn_id, ord) AS seq FROM ev),
own AS (SELECT turn_id, session_id, seq FROM e WHERE role = 'user'),
h AS (
  SELECT o.turn_id, string_agg(e.role || ': ' || COALESCE(e.message, 'None'), chr(10) ORDER BY e.seq) AS episodic_trace
  FROM own o JOIN e ON e.session_id = o.session_id AND e.seq < o.seq AND e.seq >= o.seq - 5
  GROUP BY o.turn_id
),
ctx AS (
  SELECT q.turn_id, COALESCE(kept.semantic_block, 'None') AS semantic_block,
         COALESCE(h.episodic_trace, 'None') AS episodic_trace
  FROM q LEFT JOIN kept ON q.turn_id = kept.turn_id LEFT JOIN h ON q.turn_id = h.turn_id
),
t AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY step_no, asked_at, turn_id) AS first_rank,
         ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY step_no DESC, asked_at DESC, turn_id DESC) AS last_rank
  FROM agent_turns
),
x AS (
  SELECT f.question_id, f.session_id, f.asked_at AS timestamp, f.user_question AS user_message,
         replace(CASE WHEN l.next_route = 'FINISH' THEN l.answer WHEN l.next_route = 'QUESTION' THEN l.question ELSE l.task END,
                 '[ENCODED_PLOT_HERE]', COALESCE(l.image_str, '')) AS agent_response
  FROM t f JOIN t l ON f.question_id = l.question_id AND f.first_rank = 1 AND l.last_rank = 1
),
s1 AS (SELECT question_id, turn_id FROM agent_turns WHERE step_no = 1)
SELECT x.question_id, x.session_id, x.timestamp, x.user_message, x.agent_response,
       ctx.semantic_block, ctx.episodic_trace
FROM x LEFT JOIN s1 ON x.question_id = s1.question_id LEFT JOIN ctx ON s1.turn_id = ctx.turn_id

-- One exchange per question: first step's time and question, last step's reply.
WITH t AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY step_no, asked_at, turn_id) AS first_rank,
         ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY step_no DESC, asked_at DESC, turn_id DESC) AS last_rank
  FROM agent_turns
)
SELECT f.question_id, f.session_id, f.asked_at AS timestamp, f.user_question AS user_message,
       replace(CASE WHEN l.next_route = 'FINISH' THEN l.answer WHEN l.next_route = 'QUESTION' THEN l.question ELSE l.task END,
               '[ENCODED_PLOT_HERE]', COALESCE(l.image_str, '')) AS agent_response
FROM t f JOIN t l ON f.question_id = l.question_id AND f.first_rank = 1 AND l.last_rank = 1

-- Nearest stored messages of the question's session, Euclidean distance up to 0.25.
WITH q AS (SELECT turn_id, session_id, question_embedding AS qv FROM agent_turns WHERE step_no = 1),
c AS (
  SELECT q.turn_id, m.id AS memory_id, m.message,
         CASE WHEN qv IS NULL OR m.embedding IS NULL OR len(qv) <> len(m.embedding) THEN NULL
              ELSE sqrt(list_sum(list_transform(range(1, len(qv) + 1),
                                                lambda i: (CAST(qv[i] AS DOUBLE) - CAST(m.embedding[i] AS DOUBLE)) ** 2))) END AS distance
  FROM q JOIN memory_store m ON q.session_id = m.session_id
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY turn_id ORDER BY round(distance, 12) ASC NULLS LAST, memory_id) AS rank FROM c)
SELECT turn_id, CAST(rank AS INTEGER) AS rank, memory_id, message, distance
FROM r WHERE rank <= 5 AND distance IS NOT NULL AND distance <= 0.25

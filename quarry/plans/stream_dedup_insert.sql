-- Chat messages from the topic records that are new for their session and user:
-- valid JSON objects with text session_id and message, trimmed of white space,
-- first record per key by (timestamp, partition, offset), minus stored keys.
WITH r AS (
  SELECT partition, "offset", timestamp, try(decode(value)) AS txt FROM topic_messages
),
v AS (
  SELECT partition, "offset", timestamp, txt FROM r
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
    AND json_type(txt, '$.session_id') = 'VARCHAR' AND json_type(txt, '$.message') = 'VARCHAR'
),
m AS (
  SELECT partition, "offset", timestamp,
         json_extract_string(txt, '$.session_id') AS session_id,
         COALESCE(json_extract_string(txt, '$.user_id'), 'anonymous') AS user_id,
         regexp_replace(json_extract_string(txt, '$.message'), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS message
  FROM v
),
f AS (
  SELECT session_id, user_id, message, timestamp FROM m
  QUALIFY ROW_NUMBER() OVER (PARTITION BY session_id, user_id, message ORDER BY timestamp, partition, "offset") = 1
)
SELECT f.* FROM f
WHERE NOT EXISTS (SELECT 1 FROM memory_store s
                  WHERE s.session_id = f.session_id AND s.user_id = f.user_id AND s.message = f.message)

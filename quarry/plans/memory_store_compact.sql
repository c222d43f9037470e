-- The earliest row per session, user and message stripped of white space.
SELECT id, session_id, user_id, message, embedding, timestamp
FROM memory_store
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY session_id, user_id,
               regexp_replace(message, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
  ORDER BY id) = 1

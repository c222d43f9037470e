-- Previous / Current / Next text per split cue.
WITH c AS (SELECT DISTINCT clip_id, seq, start_s, end_s, text FROM subtitle_cues),
w AS (
  SELECT *, regexp_extract_all(text, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS words, end_s - start_s AS d
  FROM c
),
p AS (
  SELECT clip_id, seq AS src_seq, j AS part,
         start_s + j * (d / ceil(len(words) / 5)) AS start_s,
         start_s + (j + 1) * (d / ceil(len(words) / 5)) AS end_s,
         array_to_string(list_slice(words, j * 5 + 1, j * 5 + 5), ' ') AS text
  FROM w, range(0, CAST(ceil(len(words) / 5) AS BIGINT)) AS r(j)
  WHERE text IS NOT NULL AND len(words) > 7 AND d > 3
  UNION ALL
  SELECT clip_id, seq, 0, start_s, end_s, text FROM w
  WHERE NOT (text IS NOT NULL AND len(words) > 7 AND d > 3)
),
split AS (
  SELECT clip_id, CAST(ROW_NUMBER() OVER (PARTITION BY clip_id ORDER BY src_seq, part) - 1 AS INTEGER) AS seq,
         src_seq, start_s, end_s, text
  FROM p
)
SELECT clip_id, seq,
       COALESCE('Previous: ' || COALESCE(LAG(text) OVER w, 'None') || chr(10) || CASE WHEN LAG(seq) OVER w IS NULL THEN NULL ELSE '' END, '')
       || 'Current: ' || COALESCE(text, 'None') || chr(10)
       || COALESCE('Next: ' || COALESCE(LEAD(text) OVER w, 'None') || chr(10) || CASE WHEN LEAD(seq) OVER w IS NULL THEN NULL ELSE '' END, '') AS context
FROM split WINDOW w AS (PARTITION BY clip_id ORDER BY seq)

-- One SRT document per clip from its split cues.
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
SELECT clip_id, CAST(COUNT(*) AS INTEGER) AS cue_count,
       string_agg(CAST(seq + 1 AS VARCHAR) || chr(10) || printf('%02d:%02d:%02d,%03d', CAST(floor(start_s / 3600) AS BIGINT), CAST(floor((start_s % 3600) / 60) AS BIGINT), CAST(floor(start_s % 60) AS BIGINT), CAST(trunc(((start_s % 60) - floor(start_s % 60)) * 1000) AS BIGINT)) || ' --> ' || printf('%02d:%02d:%02d,%03d', CAST(floor(end_s / 3600) AS BIGINT), CAST(floor((end_s % 3600) / 60) AS BIGINT), CAST(floor(end_s % 60) AS BIGINT), CAST(trunc(((end_s % 60) - floor(end_s % 60)) * 1000) AS BIGINT)) || chr(10) || COALESCE(text, 'None') || chr(10) || chr(10), '' ORDER BY seq) AS srt
FROM split GROUP BY clip_id

-- Five-second recognition windows of each clip.
WITH c AS (SELECT clip_id, rate, samples, len(samples) AS n FROM audio_clips WHERE samples IS NOT NULL),
w AS (
  SELECT clip_id, i, samples, n,
         CAST(floor(i * rate) AS BIGINT) AS lo, CAST(LEAST(floor((i + 5) * rate), n) AS BIGINT) AS hi
  FROM c, range(0, CAST(floor(n / rate) AS BIGINT), 5) AS r(i)
)
SELECT clip_id, CAST(i AS DOUBLE) AS start_s, CAST(i + 5 AS DOUBLE) AS end_s,
       CAST(hi - lo AS INTEGER) AS n_samples, list_slice(samples, lo + 1, hi) AS samples
FROM w

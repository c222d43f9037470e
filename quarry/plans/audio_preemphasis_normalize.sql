-- Pre-emphasis (y[0] = x[0], y[n] = x[n] - 0.97 x[n-1], in single precision)
-- followed by division by the largest absolute value, unless that is 0.
WITH y AS (
  SELECT clip_id, rate,
         list_transform(range(1, len(samples) + 1),
                        lambda i: CASE WHEN i = 1 THEN samples[1]
                                       ELSE CAST(samples[i] - CAST(0.97 AS FLOAT) * samples[i - 1] AS FLOAT) END) AS y
  FROM audio_clips
),
p AS (SELECT *, list_max(list_transform(y, lambda v: abs(v))) AS peak FROM y)
SELECT clip_id, rate,
       CASE WHEN y IS NULL THEN NULL
            WHEN peak = 0 OR peak IS NULL THEN y
            ELSE list_transform(y, lambda v: CAST(CAST(v AS DOUBLE) / CAST(peak AS DOUBLE) AS FLOAT)) END AS samples
FROM p

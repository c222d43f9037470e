-- Sample count, duration and peak per clip.
SELECT clip_id, rate,
       CAST(len(samples) AS INTEGER) AS n_samples,
       len(samples) / rate AS duration_s,
       CAST(list_max(list_transform(samples, lambda x: abs(x))) AS DOUBLE) AS peak,
       CASE WHEN samples IS NULL THEN 'undecodable' END AS error
FROM audio_clips

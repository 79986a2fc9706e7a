-- Kept boxes per scoring and score quantiles per endpoint and week, with the change from the calendar week before.
WITH d AS (SELECT DISTINCT * FROM detections),
t AS (
  SELECT d.*, CASE WHEN r.conf_threshold IS NULL OR isnan(r.conf_threshold) THEN 0.1 ELSE r.conf_threshold END AS threshold
  FROM d LEFT JOIN receipt_images r USING (image_id)
),
p AS (
  SELECT *, list_filter(range(1, coalesce(len(boxes), 0) + 1),
                        lambda i: confidence[i] IS NOT NULL AND NOT isnan(confidence[i]) AND confidence[i] > threshold) AS keep
  FROM t
),
k AS (
  SELECT endpoint_name, date_trunc('week', scored_at)::DATE AS week, count(*) AS n_scored, sum(len(keep))::BIGINT AS n_kept,
         list_sort(flatten(list(list_transform(keep, lambda i: confidence[i])))) AS s
  FROM p GROUP BY ALL
),
w AS (
  SELECT endpoint_name, week, n_scored, n_kept, n_kept / n_scored AS b, s[(10 * n_kept + 99) // 100] AS p10,
         s[(50 * n_kept + 99) // 100] AS p50, s[(90 * n_kept + 99) // 100] AS p90
  FROM k
)
SELECT w.*, w.b - v.b, w.p10 - v.p10, w.p50 - v.p50, w.p90 - v.p90
FROM w LEFT JOIN w v ON v.endpoint_name = w.endpoint_name AND v.week = w.week - 7

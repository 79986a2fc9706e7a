-- Number of kept detections per scoring, with a summary sentence when there are any.
WITH d AS (SELECT DISTINCT * FROM detections),
t AS (
  SELECT d.*, CASE WHEN r.conf_threshold IS NULL OR isnan(r.conf_threshold) THEN 0.1 ELSE r.conf_threshold END AS threshold
  FROM d LEFT JOIN receipt_images r USING (image_id)
),
p AS (
  SELECT *, len(list_filter(range(1, coalesce(len(boxes), 0) + 1),
                lambda i: confidence[i] IS NOT NULL AND NOT isnan(confidence[i]) AND confidence[i] > threshold))::INTEGER AS n
  FROM t
)
SELECT image_id, endpoint_name, scored_at, n AS n_receipts,
       CASE WHEN n > 0 THEN 'Detected ' || n || ' receipt(s).' END AS summary
FROM p

-- Each distinct scoring's boxes and scores above the image's threshold (0.1 by default).
WITH d AS (SELECT DISTINCT * FROM detections),
t AS (
  SELECT d.*, CASE WHEN r.conf_threshold IS NULL OR isnan(r.conf_threshold) THEN 0.1 ELSE r.conf_threshold END AS threshold
  FROM d LEFT JOIN receipt_images r USING (image_id)
),
p AS (
  SELECT *, list_filter(range(1, coalesce(len(boxes), 0) + 1),
                        lambda i: confidence[i] IS NOT NULL AND NOT isnan(confidence[i]) AND confidence[i] > threshold) AS keep
  FROM t
)
SELECT image_id, endpoint_name, scored_at, threshold,
       list_transform(keep, lambda i: boxes[i]) AS boxes, list_transform(keep, lambda i: confidence[i]) AS confidence,
       coalesce(len(boxes), 0)::INTEGER AS n_in
FROM p

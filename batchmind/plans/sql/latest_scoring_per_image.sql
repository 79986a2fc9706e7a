-- The newest distinct scoring of each image (ties: endpoint name ascending).
WITH d AS (SELECT DISTINCT * FROM detections)
SELECT image_id, endpoint_name, scored_at, boxes, confidence, (count(*) OVER (PARTITION BY image_id))::INTEGER AS n_scorings
FROM d
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY scored_at DESC, endpoint_name ASC) = 1

-- Uploads, scored uploads and kept receipts per shop and upload day.
WITH d AS (SELECT DISTINCT * FROM detections),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY scored_at DESC, endpoint_name) = 1),
i AS (
  SELECT image_id, shop_code, uploaded_at::DATE AS day,
         CASE WHEN conf_threshold IS NULL OR isnan(conf_threshold) THEN 0.1 ELSE conf_threshold END AS t
  FROM receipt_images
),
j AS (SELECT i.*, l.boxes, l.confidence, l.image_id IS NOT NULL AS scored FROM i LEFT JOIN l USING (image_id)),
k AS (
  SELECT *, len(list_filter(range(1, coalesce(len(boxes), 0) + 1),
                lambda x: confidence[x] IS NOT NULL AND NOT isnan(confidence[x]) AND confidence[x] > t)) AS n
  FROM j
)
SELECT shop_code, day, count(*) AS n_images, count(*) FILTER (WHERE scored) AS n_scored,
       coalesce(sum(n) FILTER (WHERE scored), 0)::BIGINT AS n_receipts, count(*) FILTER (WHERE scored AND n > 0) AS n_with_receipt
FROM k GROUP BY ALL

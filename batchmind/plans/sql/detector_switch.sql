-- Kept boxes of each image's latest serving scoring against the latest one of each endpoint on trial.
WITH old AS (
  SELECT * FROM (SELECT DISTINCT * FROM detections)
  QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY scored_at DESC, endpoint_name) = 1
),
new AS (
  SELECT * FROM (SELECT DISTINCT * FROM shadow_detections)
  QUALIFY row_number() OVER (PARTITION BY image_id, endpoint_name ORDER BY scored_at DESC) = 1
),
pairs AS (
  SELECT row_number() OVER () AS pair, old.endpoint_name, new.endpoint_name AS candidate_name, old.boxes, old.confidence,
         new.boxes AS new_boxes, new.confidence AS new_confidence,
         CASE WHEN conf_threshold IS NULL OR isnan(conf_threshold) THEN 0.1 ELSE conf_threshold END AS t
  FROM old JOIN new USING (image_id) LEFT JOIN receipt_images USING (image_id)
),
sides AS (
  SELECT pair, 'old' AS side, t, unnest(range(1, len(boxes) + 1)) AS i, boxes[i] AS b, confidence[i] AS s FROM pairs
  UNION ALL
  SELECT pair, 'new', t, unnest(range(1, len(new_boxes) + 1)) AS i, new_boxes[i], new_confidence[i] FROM pairs
),
kept AS (
  SELECT pair, side, i, b[1] - b[3] / 2 AS x1, b[1] + b[3] / 2 AS x2, b[2] - b[4] / 2 AS y1, b[2] + b[4] / 2 AS y2,
         b[3] * b[4] AS area,
         coalesce(b[3] > 0 AND b[4] > 0 AND isfinite(b[1]) AND isfinite(b[2]) AND isfinite(b[3]) AND isfinite(b[4]), false) AS good
  FROM sides WHERE s IS NOT NULL AND NOT isnan(s) AND s > t
),
shared AS (
  SELECT a.pair, a.i AS old_i, b.i AS new_i, a.area + b.area AS areas,
         greatest(least(a.x2, b.x2) - greatest(a.x1, b.x1), 0) * greatest(least(a.y2, b.y2) - greatest(a.y1, b.y1), 0) AS common
  FROM kept a JOIN kept b USING (pair) WHERE a.side = 'old' AND b.side = 'new' AND a.good AND b.good
),
same AS (SELECT * FROM shared WHERE common >= (areas - common) / 2),
per_pair AS (
  SELECT endpoint_name, candidate_name, (SELECT count(*) FROM kept k WHERE k.pair = p.pair AND side = 'old') AS n_old,
         (SELECT count(*) FROM kept k WHERE k.pair = p.pair AND side = 'new') AS n_new,
         (SELECT count(DISTINCT old_i) FROM same s WHERE s.pair = p.pair) AS found,
         (SELECT count(DISTINCT new_i) FROM same s WHERE s.pair = p.pair) AS known
  FROM pairs p
)
SELECT endpoint_name, candidate_name, count(*), count(*) FILTER (n_old = n_new), sum(n_old)::BIGINT, sum(n_new)::BIGINT,
       sum(found)::BIGINT, sum(n_new - known)::BIGINT
FROM per_pair GROUP BY ALL

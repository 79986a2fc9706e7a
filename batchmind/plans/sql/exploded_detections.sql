-- One row per box position of each distinct scoring; one all-NULL row when both lists are empty.
WITH d AS (SELECT DISTINCT * FROM detections),
n AS (SELECT *, greatest(coalesce(len(boxes), 0), coalesce(len(confidence), 0)) AS n FROM d),
u AS (SELECT *, unnest(CASE WHEN n > 0 THEN range(0, n) ELSE [NULL::BIGINT] END) AS i FROM n)
SELECT image_id, endpoint_name, scored_at, i::INTEGER AS box_index,
       boxes[i + 1][1] AS xc, boxes[i + 1][2] AS yc, boxes[i + 1][3] AS w, boxes[i + 1][4] AS h,
       confidence[i + 1] AS confidence
FROM u

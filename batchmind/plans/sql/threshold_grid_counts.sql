-- Boxes and scorings kept at thresholds k/20, per endpoint.
WITH d AS (SELECT DISTINCT * FROM detections),
p AS (
  SELECT endpoint_name,
         list_filter(list_transform(range(1, coalesce(len(boxes), 0) + 1), lambda i: confidence[i]),
                     lambda s: s IS NOT NULL AND NOT isnan(s)) AS sc
  FROM d
),
th AS (SELECT k::DOUBLE / 20 AS t FROM range(0, 20) r(k)),
c AS (SELECT endpoint_name, t, len(list_filter(sc, lambda s: s > t)) AS n FROM p CROSS JOIN th)
SELECT endpoint_name, t AS threshold, sum(n)::BIGINT AS n_boxes, count(*) FILTER (WHERE n > 0) AS n_scorings_with_box,
       count(*) AS n_scorings
FROM c GROUP BY ALL

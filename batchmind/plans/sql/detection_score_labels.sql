-- Two-decimal score label of every detected box.
WITH d AS (SELECT DISTINCT * FROM detections),
n AS (SELECT *, greatest(coalesce(len(boxes), 0), coalesce(len(confidence), 0)) AS n FROM d),
u AS (SELECT *, unnest(range(0, n)) AS i FROM n WHERE n > 0)
SELECT image_id, endpoint_name, scored_at, i::INTEGER AS box_index,
       CASE WHEN confidence[i + 1] IS NULL OR isnan(confidence[i + 1]) THEN NULL ELSE printf('%.2f', confidence[i + 1]) END AS score_text,
       CASE WHEN confidence[i + 1] IS NULL OR isnan(confidence[i + 1]) THEN NULL ELSE printf('%.2f', confidence[i + 1]) END AS label
FROM u

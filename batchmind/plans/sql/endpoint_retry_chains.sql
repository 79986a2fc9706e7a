-- Per image: requests until the first usable endpoint response (status 200 and a complete first prediction).
WITH v AS (
  SELECT image_id, request_id, sent_at, elapsed_ms, status_code,
         CASE WHEN json_valid(response_json) THEN response_json END AS body
  FROM endpoint_log
), u AS (
  SELECT image_id, request_id, sent_at, elapsed_ms,
         coalesce(status_code = 200
                  AND json_type(body, '$.predictions') = 'ARRAY'
                  AND json_array_length(body, '$.predictions') > 0
                  AND json_type(body, '$.predictions[0].boxes') = 'ARRAY'
                  AND json_type(body, '$.predictions[0].confidence') = 'ARRAY', false) AS usable
  FROM v
), f AS (
  SELECT image_id, min((sent_at, request_id)) AS first FROM u WHERE usable GROUP BY image_id
)
SELECT image_id, count(*) AS n_requests,
       count(*) FILTER (WHERE f.first IS NULL OR (sent_at, request_id) <= f.first) AS n_until_usable,
       max(f.first[2]) AS first_usable_request_id,
       sum(elapsed_ms) FILTER (WHERE f.first IS NULL OR (sent_at, request_id) <= f.first)::BIGINT AS elapsed_ms_until_usable,
       bool_or(usable) AS usable
FROM u LEFT JOIN f USING (image_id)
GROUP BY image_id

-- Sentiment and summary of each call's reply when the whole reply is one JSON object.
WITH t AS (
  SELECT call_id, feedback_id,
         trim(reply, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288)) AS body
  FROM llm_calls
), v AS (
  SELECT *, CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS obj FROM t
)
SELECT call_id, feedback_id,
       json_extract_string(obj, '$.sentiment') AS sentiment,
       json_extract_string(obj, '$.summary') AS summary
FROM v

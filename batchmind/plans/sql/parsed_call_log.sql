-- Reply fields and canonical label of every call.
WITH t AS (
  SELECT call_id, feedback_id,
         trim(reply, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288)) AS body
  FROM llm_calls
), v AS (
  SELECT call_id, feedback_id, CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS obj FROM t
), f AS (
  SELECT call_id, feedback_id, json_extract_string(obj, '$.sentiment') AS sentiment,
         json_extract_string(obj, '$.summary') AS summary FROM v
), k AS (
  SELECT *, lower(trim(sentiment, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288))) AS key FROM f
)
SELECT call_id, feedback_id, sentiment, summary,
  CASE WHEN sentiment IS NULL THEN NULL
       WHEN key IN ('positive', 'ポジティブ') THEN 'positive'
       WHEN key IN ('negative', 'ネガティブ') THEN 'negative'
       WHEN key IN ('neutral', 'ニュートラル') THEN 'neutral'
       ELSE 'other' END AS label
FROM k

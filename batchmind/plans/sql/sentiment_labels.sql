-- Canonical sentiment label of each call's extracted sentiment.
WITH t AS (
  SELECT call_id,
         trim(reply, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288)) AS body
  FROM llm_calls
), v AS (
  SELECT call_id, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END,
                                      '$.sentiment') AS raw_sentiment
  FROM t
), k AS (
  SELECT *, lower(trim(raw_sentiment, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288))) AS key FROM v
)
SELECT call_id, raw_sentiment,
  CASE WHEN raw_sentiment IS NULL THEN NULL
       WHEN key IN ('positive', 'ポジティブ') THEN 'positive'
       WHEN key IN ('negative', 'ネガティブ') THEN 'negative'
       WHEN key IN ('neutral', 'ニュートラル') THEN 'neutral'
       ELSE 'other' END AS label
FROM k

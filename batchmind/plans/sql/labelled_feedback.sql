-- Current feedback with the canonical label of its final model reply.
WITH cur AS (
  SELECT * FROM feedback
  QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY revision DESC, received_at DESC) = 1
), fin AS (
  SELECT feedback_id, reply FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY attempt DESC, requested_at DESC, call_id DESC) = 1
), raw AS (
  SELECT feedback_id, trim(reply, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288)) AS body FROM fin
), lab AS (
  SELECT feedback_id,
         lower(trim(json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END, '$.sentiment'),
                    chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288))) AS k,
         json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END, '$.sentiment') AS s
  FROM raw
)
SELECT cur.*,
  CASE WHEN lab.feedback_id IS NULL THEN 'unscored'
       WHEN lab.s IS NULL THEN 'unparsed'
       WHEN k IN ('positive', 'ポジティブ') THEN 'positive'
       WHEN k IN ('negative', 'ネガティブ') THEN 'negative'
       WHEN k IN ('neutral', 'ニュートラル') THEN 'neutral'
       ELSE 'other' END AS label
FROM cur LEFT JOIN lab USING (feedback_id)

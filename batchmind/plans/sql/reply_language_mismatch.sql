-- Per endpoint and day: label spellings of model replies by language, against the feedback item's language.
WITH cur AS (
  SELECT feedback_id, lang FROM feedback
  QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY revision DESC, received_at DESC) = 1
), t AS (
  SELECT feedback_id, endpoint_name, requested_at::DATE AS day,
         trim(reply, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288)) AS body
  FROM llm_calls
), c AS (
  SELECT feedback_id, endpoint_name, day,
         lower(trim(json_extract_string(
           CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END, '$.sentiment'),
           chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288))) AS k
  FROM t
), s AS (
  SELECT c.*, CASE WHEN k IN ('ポジティブ', 'ネガティブ', 'ニュートラル') THEN 'ja'
                   WHEN k IN ('positive', 'negative', 'neutral') THEN 'en' END AS spelled
  FROM c
)
SELECT endpoint_name, day, count(*) AS n_calls, count(spelled) AS n_labelled,
       count(*) FILTER (WHERE spelled = 'ja') AS n_japanese, count(*) FILTER (WHERE spelled = 'en') AS n_english,
       count(*) FILTER (WHERE cur.lang IN ('ja', 'en') AND spelled <> cur.lang) AS n_mismatch
FROM s LEFT JOIN cur USING (feedback_id)
GROUP BY endpoint_name, day

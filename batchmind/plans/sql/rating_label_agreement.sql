-- Per endpoint of the final call: model labels of current feedback against the sentiment its rating implies.
WITH cur AS (
  SELECT feedback_id, rating FROM feedback
  QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY revision DESC, received_at DESC) = 1
), fin AS (
  SELECT feedback_id, endpoint_name,
         trim(reply, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288)) AS body
  FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY attempt DESC, requested_at DESC, call_id DESC) = 1
), lab AS (
  SELECT feedback_id, endpoint_name,
         json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END, '$.sentiment') AS s
  FROM fin
), j AS (
  SELECT lab.endpoint_name, lab.s,
         CASE WHEN lower(trim(s, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288))) IN ('positive', 'ポジティブ') THEN 'positive'
              WHEN lower(trim(s, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288))) IN ('negative', 'ネガティブ') THEN 'negative'
              WHEN lower(trim(s, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288))) IN ('neutral', 'ニュートラル') THEN 'neutral'
         END AS label,
         CASE WHEN cur.rating IN (4, 5) THEN 'positive' WHEN cur.rating = 3 THEN 'neutral'
              WHEN cur.rating IN (1, 2) THEN 'negative' END AS expected
  FROM cur JOIN lab USING (feedback_id)
)
SELECT endpoint_name, count(*) AS n_scored, count(*) FILTER (WHERE s IS NULL) AS n_unparsed,
       count(*) FILTER (WHERE label IS NOT NULL AND expected IS NOT NULL) AS n_rated,
       count(*) FILTER (WHERE label IS NOT NULL AND label = expected) AS n_agree,
       CASE WHEN count(*) FILTER (WHERE label IS NOT NULL AND expected IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE label IS NOT NULL AND label = expected))::DOUBLE
                 / count(*) FILTER (WHERE label IS NOT NULL AND expected IS NOT NULL) END AS agreement
FROM j GROUP BY endpoint_name

-- How many replies parse, per endpoint and call status.
WITH t AS (
  SELECT endpoint_name, status, reply,
         trim(reply, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288)) AS body FROM llm_calls
), v AS (
  SELECT *, CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS obj FROM t
), f AS (
  SELECT *, json_extract_string(obj, '$.sentiment') AS s, json_extract_string(obj, '$.summary') AS m FROM v
)
SELECT endpoint_name, status, count(*) AS n_calls, count(reply) AS n_reply, count(s) AS n_parsed,
       count(*) FILTER (WHERE lower(trim(s, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288)))
                        IN ('positive', 'ポジティブ', 'negative', 'ネガティブ', 'neutral', 'ニュートラル')) AS n_known_label,
       count(m) AS n_summary
FROM f GROUP BY ALL

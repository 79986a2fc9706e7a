-- Call attempts and outcomes per endpoint and day.
WITH per AS (
  SELECT endpoint_name, requested_at::DATE AS day, feedback_id, count(*) AS n,
         count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'timeout') AS t,
         count(*) FILTER (WHERE status = 'rate_limited') AS r, count(*) FILTER (WHERE status = 'error') AS e
  FROM llm_calls GROUP BY ALL
)
SELECT endpoint_name, day, sum(n)::BIGINT AS n_calls, sum(ok)::BIGINT AS n_ok, sum(t)::BIGINT AS n_timeout,
       sum(r)::BIGINT AS n_rate_limited, sum(e)::BIGINT AS n_error, count(*) AS n_feedback,
       count(*) FILTER (WHERE n > 1) AS n_retried
FROM per GROUP BY ALL

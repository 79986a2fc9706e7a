-- Token sums per endpoint and day against the endpoint's output limit.
SELECT c.endpoint_name, c.requested_at::DATE AS day, count(*) AS n_calls, sum(c.input_tokens)::BIGINT AS input_tokens,
       sum(c.output_tokens)::BIGINT AS output_tokens, max(c.output_tokens) AS max_output_tokens,
       count(*) FILTER (WHERE e.max_tokens IS NOT NULL AND c.output_tokens > e.max_tokens) AS over_limit
FROM llm_calls c LEFT JOIN model_endpoints e USING (endpoint_name) GROUP BY ALL

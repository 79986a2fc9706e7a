-- Cost of all successful calls per endpoint and day, at the last price entered for the time of the call.
WITH calls AS (
  SELECT endpoint_name, status, requested_at, input_tokens, output_tokens FROM llm_calls
  UNION ALL SELECT endpoint_name, status, requested_at, input_tokens, output_tokens FROM chat_calls
),
prices AS (
  SELECT * FROM endpoint_prices QUALIFY row_number() OVER (PARTITION BY endpoint_name, valid_from ORDER BY price_id DESC) = 1
),
billed AS (
  SELECT c.*, p.price_id, (coalesce(input_tokens, 0) * input_price + coalesce(output_tokens, 0) * output_price) / 1e6 AS cost
  FROM calls c ASOF LEFT JOIN prices p ON c.endpoint_name = p.endpoint_name AND c.requested_at >= p.valid_from
)
SELECT endpoint_name, requested_at::DATE AS day, count(*),
       count(*) FILTER (status = 'ok' AND price_id IS NOT NULL), count(*) FILTER (status = 'ok' AND price_id IS NULL),
       coalesce(sum(cost) FILTER (status = 'ok'), 0)
FROM billed GROUP BY ALL

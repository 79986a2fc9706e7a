-- The reasoning test model's parsed reply for chats on the reasoning endpoint.
WITH t AS (SELECT DISTINCT * FROM chat_turns WHERE content IS NOT NULL),
c AS (
  SELECT chat_id, arg_min(endpoint_name, turn) AS endpoint_name, arg_min_null(max_tokens, turn) AS max_tokens,
         arg_min_null(thinking_budget, turn) AS budget,
         string_agg(lower(role) || ':' || content, chr(10) ORDER BY turn) AS m
  FROM t GROUP BY chat_id
)
SELECT chat_id, coalesce(budget, 4000) AS budget, coalesce(max_tokens, 8000) AS max_tokens,
       substr(md5(m), 1, 16) AS digest
FROM c WHERE endpoint_name = 'chat-reasoner-v1'

-- The chat test model's reply per chat: a digest of endpoint, limit and ordered messages.
WITH t AS (SELECT DISTINCT * FROM chat_turns WHERE content IS NOT NULL),
c AS (
  SELECT chat_id, arg_min(endpoint_name, turn) AS endpoint_name, arg_min_null(max_tokens, turn) AS max_tokens,
         count(*)::INTEGER AS n_messages,
         string_agg(lower(role) || ':' || content, chr(10) ORDER BY turn) AS m
  FROM t GROUP BY chat_id
)
SELECT chat_id, n_messages,
       'chat:' || substr(md5(endpoint_name || '|' || coalesce(max_tokens::VARCHAR, '') || '|' || m), 1, 16) AS reply
FROM c

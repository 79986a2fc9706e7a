-- Chats whose limits were clamped, defaulted or rejected per endpoint and day, with the calls and tokens they used.
WITH chats AS (
  SELECT DISTINCT chat_id, endpoint_name, max_tokens, thinking_budget, sent_at::DATE AS day FROM chat_turns
  QUALIFY rank() OVER (PARTITION BY chat_id ORDER BY turn) = 1
),
per_chat AS (
  SELECT h.endpoint_name, h.day, h.chat_id,
         coalesce(bool_or(sent_max_tokens <> max_tokens), false)
           OR coalesce(bool_or(sent_thinking_budget <> thinking_budget), false) AS clamped,
         coalesce(bool_or(max_tokens IS NULL AND sent_max_tokens IS NOT NULL
                          OR thinking_budget IS NULL AND sent_thinking_budget IS NOT NULL), false) AS defaulted,
         coalesce(bool_or(status = 'rejected'), false) AS rejected,
         count(call_id) AS n, sum(input_tokens) AS i, sum(output_tokens) AS o
  FROM chats h LEFT JOIN chat_calls c USING (chat_id) GROUP BY ALL
),
p AS (SELECT *, clamped OR defaulted OR rejected AS affected FROM per_chat)
SELECT endpoint_name, day, count(*), count(*) FILTER (clamped), count(*) FILTER (defaulted), count(*) FILTER (rejected),
       count(*) FILTER (affected), coalesce(sum(n) FILTER (affected), 0)::BIGINT,
       coalesce(sum(i) FILTER (affected), 0)::BIGINT, coalesce(sum(o) FILTER (affected), 0)::BIGINT
FROM p GROUP BY ALL

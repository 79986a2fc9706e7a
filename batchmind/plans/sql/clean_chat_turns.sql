-- Distinct chat turns with content and a known role, role lower-cased.
SELECT DISTINCT chat_id, turn, lower(role) AS role, content, endpoint_name, max_tokens, thinking_budget, sent_at
FROM chat_turns
WHERE content IS NOT NULL AND lower(role) IN ('system', 'user', 'assistant')

-- One ordered message list per chat from distinct turns.
WITH t AS (SELECT DISTINCT * FROM chat_turns)
SELECT chat_id, arg_min(endpoint_name, turn) AS endpoint_name, count(*)::INTEGER AS n_turns,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       list({'role': lower(role), 'content': content} ORDER BY turn) AS messages,
       greatest(0, max(turn) - count(*) FILTER (WHERE turn >= 1))::INTEGER AS gaps
FROM t GROUP BY chat_id

WITH asked AS (
    SELECT chat_id, arg_min(endpoint_name, turn) AS endpoint_name, max(sent_at) AS asked_at FROM chat_turns GROUP BY chat_id
), calls AS (
    SELECT a.chat_id, c.status, c.requested_at, c.call_id, c.requested_at + to_milliseconds(c.latency_ms) AS replied_at, a.asked_at
    FROM asked a JOIN chat_calls c ON c.chat_id = a.chat_id
        AND c.requested_at BETWEEN a.asked_at AND a.asked_at + INTERVAL 15 MINUTE
)
SELECT a.chat_id, a.endpoint_name, a.asked_at, count(c.chat_id) AS n_calls,
       arg_max(c.status, (c.requested_at, c.call_id)) FILTER (c.chat_id IS NOT NULL) AS last_status
FROM asked a LEFT JOIN calls c ON c.chat_id = a.chat_id
GROUP BY ALL
HAVING count(*) FILTER (c.status = 'ok' AND c.replied_at <= a.asked_at + INTERVAL 15 MINUTE) = 0

-- The last call attempt of each feedback item and the number of attempts.
SELECT feedback_id, call_id, endpoint_name, count(*) OVER (PARTITION BY feedback_id) AS attempts, status, reply, requested_at
FROM llm_calls
QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY attempt DESC, requested_at DESC, call_id DESC) = 1

-- Distinct usable feedback rows with their lateness flag.
SELECT DISTINCT feedback_id, revision, customer_id, shop_code, feedback_text, lang, rating, submitted_at, received_at,
       coalesce(received_at - submitted_at > INTERVAL 24 HOUR, false) AS is_late
FROM feedback
WHERE feedback_text IS NOT NULL
  AND NOT regexp_full_match(feedback_text, '[ \t\r\n　]*')
  AND received_at IS NOT NULL

-- The surviving (newest) delivery of each feedback item.
SELECT feedback_id, revision, customer_id, shop_code, feedback_text, lang, rating, submitted_at, received_at
FROM (SELECT DISTINCT * FROM feedback)
QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY revision DESC, received_at DESC) = 1

-- Newest revision per feedback item, with the test model's sentiment and summary.
WITH cur AS (
  SELECT * FROM feedback
  QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY revision DESC, received_at DESC) = 1
), p AS (
  SELECT feedback_id, customer_id, feedback_text, 'Classify: ' || feedback_text AS prompt FROM cur
), h AS (
  SELECT *, ('0x' || substr(md5(prompt), 1, 4))::INTEGER AS h FROM p
)
SELECT feedback_id, customer_id, feedback_text,
  CASE WHEN prompt IS NULL OR h % 17 = 0 THEN NULL ELSE ['positive', 'negative', 'neutral'][h % 3 + 1] END AS sentiment,
  CASE WHEN prompt IS NULL OR h % 17 = 0 THEN NULL ELSE right(prompt, 40) END AS summary
FROM h

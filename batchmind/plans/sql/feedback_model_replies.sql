-- The test model's raw reply to every feedback row's prompt.
WITH p AS (
  SELECT feedback_id, revision, 'Classify: ' || feedback_text AS prompt FROM feedback
), h AS (
  SELECT *, ('0x' || substr(md5(prompt), 1, 4))::INTEGER AS h FROM p
)
SELECT feedback_id, revision,
  CASE WHEN prompt IS NULL THEN NULL
       WHEN h % 17 = 0 THEN 'no answer'
       ELSE to_json({'sentiment': ['positive', 'negative', 'neutral'][h % 3 + 1], 'summary': right(prompt, 40)})::VARCHAR
  END AS reply
FROM h

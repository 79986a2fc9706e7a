-- Distinct rows and distinct feedback items per shop and submission day.
SELECT shop_code, submitted_at::DATE AS day, count(*) AS n_rows, count(DISTINCT feedback_id) AS n_feedback
FROM (SELECT DISTINCT * FROM feedback) GROUP BY ALL

-- Every feedback row with its prompt; NULL text gives a NULL prompt.
SELECT feedback_id, revision, customer_id, feedback_text, 'Classify: ' || feedback_text AS prompt
FROM feedback

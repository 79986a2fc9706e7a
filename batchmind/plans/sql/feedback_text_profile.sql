-- Text profile per language over all feedback rows.
SELECT lang, count(*) AS n_rows,
       count(*) FILTER (WHERE feedback_text IS NULL) AS n_null_text,
       count(*) FILTER (WHERE regexp_full_match(feedback_text, '[ \t\r\n　]*')) AS n_blank,
       min(length(feedback_text))::INTEGER AS min_chars, max(length(feedback_text))::INTEGER AS max_chars,
       avg(length(feedback_text)) AS avg_chars,
       count(*) FILTER (WHERE regexp_matches(feedback_text, '[^\x00-\x7F]')) AS n_non_ascii,
       count(*) FILTER (WHERE regexp_matches(feedback_text, '^[ \t\r\n　]|[ \t\r\n　]$')) AS n_edge_space
FROM feedback GROUP BY lang

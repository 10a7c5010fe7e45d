WITH merged AS ${newest_versions}
SELECT transaction_id, last_batch, student_id, session_id, step_duration, problem_name, selection,
       input_text, event_time, outcome
FROM (WITH tutor_log AS (SELECT * FROM merged) SELECT * FROM ${clean_log})
JOIN (SELECT transaction_id, batch_no AS last_batch FROM merged) USING (transaction_id)

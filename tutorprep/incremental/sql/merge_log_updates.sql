SELECT transaction_id, first_batch, first_id, batch_no AS last_batch, student_id, session_id,
       tutor_event_time, duration_sec, problem_name, response_type, selection, input_text, outcome
FROM ${newest_versions}

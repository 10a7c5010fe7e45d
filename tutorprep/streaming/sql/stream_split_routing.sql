SELECT row_id, split_name, transaction_id, student_id, session_id, event_minute, label
FROM ${validate_attempts} JOIN ${student_splits} USING (student_id)

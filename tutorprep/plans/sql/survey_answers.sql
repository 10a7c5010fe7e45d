SELECT row_id, transaction_id, student_id, session_id, response_type, selection, input_text,
       tutor_event_time AS event_time, outcome
FROM ${graded_rows}
WHERE problem_name = 'survey'

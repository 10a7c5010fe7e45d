SELECT row_id, transaction_id, student_id, session_id, duration_sec AS step_duration,
       if(problem_name = 'articleTutorA', 'articleTutor-A', problem_name) AS problem_name,
       problem_view, attempt_at_step, selection, input_text, condition_name, kc_default,
       tutor_event_time AS event_time, outcome
FROM ${graded_rows}
WHERE problem_name IS DISTINCT FROM 'survey'
  AND response_type IS DISTINCT FROM 'HINT_REQUEST'
  AND selection IS DISTINCT FROM 'done'
  AND selection IS DISTINCT FROM 'dorminButton1'

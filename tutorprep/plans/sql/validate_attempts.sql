SELECT row_id, transaction_id, student_id, session_id,
       try_cast(step_duration AS DOUBLE) AS step_duration,
       problem_name, problem_view, attempt_at_step, selection, input_text, condition_name,
       kc_default, event_ts::DATE AS event_date, date_trunc('minute', event_ts) AS event_minute,
       event_ts, try_cast(box_text AS INT) AS box, (outcome = 'CORRECT')::INT AS label, outcome
FROM ${checked_attempts}
WHERE reasons = ''

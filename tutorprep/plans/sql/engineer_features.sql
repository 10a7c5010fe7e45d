WITH timeline AS (
    SELECT attempt.*, event_minute AS moment, coalesce(copy_no, 1) AS copy_no, sex, age
    FROM ${validate_attempts} AS attempt LEFT JOIN ${survey_demographics} USING (student_id)
)
SELECT row_id, copy_no, transaction_id, student_id, session_id, step_duration, problem_name,
       problem_view, attempt_at_step, selection, input_text, condition_name, kc_default,
       event_date, event_minute, sex, age, problem_duration, total_duration, problem_pc, total_pc,
       step_order, outcome
FROM ${running_features}

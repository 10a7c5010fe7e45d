SELECT row_id, student_id, session_id, event_minute, sex, age, problem_duration, total_duration,
       problem_pc, total_pc, step_order, outcome
FROM ${engineer_features_last_age}

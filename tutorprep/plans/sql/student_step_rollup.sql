WITH hints_as_attempts AS (
    SELECT * REPLACE ('ATTEMPT' AS response_type, 'CORRECT' AS outcome)
    FROM ${graded_rows}
    WHERE response_type = 'HINT_REQUEST'
),
actions AS (
    SELECT *, outcome AS kind FROM ${validate_attempts}
    UNION ALL
    SELECT *, 'HINT'
    FROM (WITH tutor_log AS (SELECT * FROM hints_as_attempts) SELECT * FROM ${validate_attempts})
)
SELECT student_id, session_id, problem_name, problem_view, box,
       first(kc_default ORDER BY event_minute, row_id) AS kc_default,
       first(row_id ORDER BY event_minute, row_id) AS first_row_id,
       min(event_minute) AS first_minute, first(kind ORDER BY event_minute, row_id) AS first_action,
       count(*) FILTER (kind = 'CORRECT') AS n_correct,
       count(*) FILTER (kind = 'INCORRECT') AS n_incorrect,
       count(*) FILTER (kind = 'HINT') AS n_hints, sum(step_duration) AS step_duration
FROM actions
GROUP BY student_id, session_id, problem_name, problem_view, box

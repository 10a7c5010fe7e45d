WITH unblocked AS (SELECT * FROM tutor_log ANTI JOIN blocked_transactions USING (transaction_id)),
not_survey AS (SELECT * FROM ${graded_rows} WHERE problem_name IS DISTINCT FROM 'survey'),
not_hint AS (SELECT * FROM not_survey WHERE response_type IS DISTINCT FROM 'HINT_REQUEST'),
stages (stage_no, stage_name, n_rows, n_students) AS (
    SELECT 1, 'raw', count(*), count(DISTINCT student_id) FROM tutor_log
    UNION ALL SELECT 2, 'unblocked', count(*), count(DISTINCT student_id) FROM unblocked
    UNION ALL SELECT 3, 'graded', count(*), count(DISTINCT student_id) FROM ${graded_rows}
    UNION ALL SELECT 4, 'not_survey', count(*), count(DISTINCT student_id) FROM not_survey
    UNION ALL SELECT 5, 'not_hint', count(*), count(DISTINCT student_id) FROM not_hint
    UNION ALL SELECT 6, 'not_button', count(*), count(DISTINCT student_id) FROM ${clean_log}
    UNION ALL SELECT 7, 'valid', count(*), count(DISTINCT student_id) FROM ${validate_attempts}
)
SELECT stage_no, stage_name, n_rows,
       coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_removed, n_students
FROM stages

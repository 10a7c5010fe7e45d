SELECT row_id, student_id, session_id,
       count(*) OVER lifetime AS n_prior, sum(label) OVER lifetime / n_prior AS prior_total_pc,
       count(*) OVER sitting AS n_prior_session,
       sum(label) OVER sitting / n_prior_session AS prior_problem_pc, label
FROM ${validate_attempts}
WINDOW lifetime AS (PARTITION BY student_id ORDER BY event_minute, row_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       sitting AS (PARTITION BY student_id, session_id ORDER BY event_minute, row_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

WITH moves AS (
    SELECT problem_name, lag(box) OVER sitting AS prev_box, box, label
    FROM ${validate_attempts}
    WINDOW sitting AS (PARTITION BY student_id, session_id ORDER BY event_minute, row_id)
    QUALIFY lag(problem_name) OVER sitting = problem_name
)
SELECT problem_name, prev_box, box, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY problem_name, prev_box) AS move_share,
       avg(label) AS correct_share
FROM moves
GROUP BY problem_name, prev_box, box

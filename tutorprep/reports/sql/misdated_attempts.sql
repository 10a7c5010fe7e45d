WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY student_id, session_id, event_date) AS in_sitting,
           count(*) OVER (PARTITION BY student_id, event_date) AS by_student,
           (SELECT list(event_date ORDER BY event_date)[count(*) // 2 + 1]
            FROM ${validate_attempts}) AS middle
    FROM ${validate_attempts}
)
SELECT row_id, transaction_id, student_id, session_id, event_date,
       coalesce(first(if(in_sitting > 1, event_date, NULL)) OVER sitting,
                first(if(by_student > 1, event_date, NULL)) OVER student,
                middle) AS session_date,
       (event_date - session_date)::INT AS days_off
FROM counted
WINDOW sitting AS (PARTITION BY student_id, session_id
                   ORDER BY in_sitting DESC, abs(event_date - middle), event_date),
       student AS (PARTITION BY student_id
                   ORDER BY by_student DESC, abs(event_date - middle), event_date)
QUALIFY abs(days_off) > 180

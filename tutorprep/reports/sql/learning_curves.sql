WITH practice AS (
    SELECT *, row_number() OVER (PARTITION BY student_id, kc_default ORDER BY event_minute, row_id)
               AS opportunity
    FROM ${validate_attempts}
    WHERE kc_default IS NOT NULL
)
SELECT kc_default, opportunity, count(*) AS n_students, avg(1 - label) AS error_rate,
       avg(step_duration) AS mean_duration
FROM practice
GROUP BY kc_default, opportunity

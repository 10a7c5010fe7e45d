-- The running features of the rows of "timeline", which go by moment, row_id and copy_no.
SELECT *,
       if(step_duration IS NULL, NULL, sum(step_duration) OVER sitting) AS problem_duration,
       if(step_duration IS NULL, NULL, sum(step_duration) OVER lifetime) AS total_duration,
       sum(label) OVER sitting / count(*) OVER sitting AS problem_pc,
       sum(label) OVER lifetime / count(*) OVER lifetime AS total_pc,
       CASE
           WHEN lag(box) OVER walk IS NULL THEN 'First'
           WHEN box = lag(box) OVER walk THEN 'Same'
           WHEN box = lag(box) OVER walk + 1 THEN 'Next'
           WHEN box > lag(box) OVER walk THEN 'Skip Ahead'
           ELSE 'Skip Back'
       END AS step_order
FROM timeline
WINDOW lifetime AS (PARTITION BY student_id ORDER BY moment, row_id, copy_no),
       sitting AS (PARTITION BY student_id, session_id ORDER BY moment, row_id, copy_no),
       walk AS (PARTITION BY session_id ORDER BY student_id, moment, row_id, copy_no)

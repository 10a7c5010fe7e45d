SELECT row_id, transaction_id, student_id,
       if(problem_name = 'articleTutorA', 'articleTutor-A', problem_name) AS problem_name, outcome,
       CASE
           WHEN transaction_id IN (SELECT transaction_id FROM blocked_transactions) THEN 'blocked'
           WHEN outcome IS NULL THEN 'ungraded'
           WHEN problem_name = 'survey' THEN 'survey'
           WHEN response_type = 'HINT_REQUEST' THEN 'hint'
           WHEN selection IN ('done', 'dorminButton1') THEN 'button'
           WHEN reasons IS NOT NULL THEN 'invalid'
           ELSE 'attempt'
       END AS route,
       reasons
FROM tutor_log LEFT JOIN (SELECT row_id, reasons FROM ${quarantine_rows}) USING (row_id)

-- Each student's last answer on their sex.
SELECT student_id, input_text AS sex, row_id AS sex_row_id,
       count(*) OVER (PARTITION BY student_id) AS n_sex_answers
FROM ${survey_answers}
WHERE student_id IS NOT NULL AND selection = 'dorminComboBox1'
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY row_id DESC) = 1

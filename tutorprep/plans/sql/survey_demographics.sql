SELECT student_id, coalesce(copy_no, 1)::INT AS copy_no, sex, age
FROM ${sex_answers} FULL JOIN ${accepted_ages} USING (student_id)

SELECT student_id, sex, sex_row_id, age, age_row_id
FROM ${sex_answers}
FULL JOIN (SELECT * FROM ${accepted_ages} WHERE copy_no = n_ages) USING (student_id)

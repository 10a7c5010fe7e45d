SELECT student_id, sex, age,
       coalesce(n_sex_answers, 0) AS n_sex_answers, coalesce(n_ages, 0) AS n_ages
FROM ${sex_answers}
FULL JOIN (SELECT * FROM ${accepted_ages} WHERE copy_no = n_ages) USING (student_id)

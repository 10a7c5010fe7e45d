-- Every age answer that is a number.
SELECT student_id, try_cast(input_text AS DOUBLE) AS age, row_id AS age_row_id,
       row_number() OVER (PARTITION BY student_id ORDER BY row_id) AS copy_no,
       count(*) OVER (PARTITION BY student_id) AS n_ages
FROM ${survey_answers}
WHERE student_id IS NOT NULL
  AND selection = 'dorminTextField1'
  AND regexp_full_match(rtrim(input_text, ' '), '[0-9]{1,9}([.][0-9]+)?')

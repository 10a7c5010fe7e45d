SELECT dataset, count(row_id) AS n_rows, count(DISTINCT student_id) AS n_students,
       count(*) FILTER (outcome = 'CORRECT') AS n_correct,
       if(dataset LIKE '%engineered', count(*) FILTER (step_order = 'Next'), NULL) AS n_next,
       avg(total_pc) AS mean_total_pc
FROM unnest(['data_cleaned', 'data_engineered', 'dev_data', 'cv_data', 'dev_data_engineered',
             'cv_data_engineered', 'test_data_engineered']) AS names (dataset)
LEFT JOIN ${dataset_rows} USING (dataset)
GROUP BY dataset

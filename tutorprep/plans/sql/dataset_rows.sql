-- The rows of all seven datasets.
SELECT 'data_cleaned' AS dataset, * EXCLUDE (step_duration) FROM ${clean_log}
UNION ALL BY NAME
SELECT 'data_engineered' AS dataset, * FROM ${engineer_features}
UNION ALL BY NAME
SELECT split_name || '_data' AS dataset, * EXCLUDE (step_duration) FROM ${split_cleaned}
UNION ALL BY NAME
SELECT split_name || '_data_engineered' AS dataset, * FROM ${split_engineered}

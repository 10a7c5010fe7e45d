WITH versions AS (
    SELECT transaction_id, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM tutor_log)
    GROUP BY transaction_id
)
SELECT transaction_id, count(*) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       n_versions, count(DISTINCT [outcome]) > 1 AS outcome_differs
FROM tutor_log JOIN versions USING (transaction_id)
GROUP BY transaction_id, n_versions
HAVING n_rows > 1

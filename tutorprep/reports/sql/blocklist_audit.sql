WITH faulty AS (
    WITH blocked_transactions AS (SELECT NULL::VARCHAR AS transaction_id)
    SELECT DISTINCT transaction_id, true AS is_faulty FROM ${quarantine_rows}
),
listed AS (
    SELECT transaction_id, count(*) AS n_listed
    FROM blocked_transactions
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
),
logged AS (SELECT transaction_id, count(*) AS n_logged FROM tutor_log GROUP BY transaction_id)
SELECT transaction_id,
       CASE
           WHEN is_faulty AND n_listed > 0 THEN 'confirmed'
           WHEN is_faulty THEN 'missed'
           WHEN n_logged > 0 THEN 'unexplained'
           ELSE 'absent'
       END AS finding,
       coalesce(n_listed, 0) AS n_entries, coalesce(n_logged, 0) AS n_log_rows
FROM faulty FULL JOIN listed USING (transaction_id) LEFT JOIN logged USING (transaction_id)

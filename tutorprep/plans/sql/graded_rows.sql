-- The rows that are neither blocked nor ungraded.
SELECT *
FROM tutor_log AS log
WHERE outcome IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM blocked_transactions WHERE transaction_id = log.transaction_id)

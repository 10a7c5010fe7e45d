-- Each transaction's last delivered row; row_id is the place of its first in the order of delivery.
WITH deliveries AS (
    SELECT *, row_number() OVER (ORDER BY batch_no NULLS FIRST, update_id) AS delivery_no
    FROM (SELECT * RENAME (row_id AS update_id) FROM tutor_log
          UNION ALL BY NAME
          SELECT * FROM log_updates)
)
SELECT *, first(delivery_no) OVER earliest AS row_id, first(batch_no) OVER earliest AS first_batch,
       first(update_id) OVER earliest AS first_id
FROM deliveries
WINDOW earliest AS (PARTITION BY transaction_id ORDER BY delivery_no)
QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY transaction_id)

WITH assigned AS (SELECT * FROM ${validate_attempts} JOIN ${student_splits} USING (student_id)),
training AS (SELECT * FROM assigned WHERE split_name = 'cv'),
predicted AS (
    SELECT split_name, label,
           (SELECT (count(*) FILTER (label = 1) + 1) / (count(*) + 2) FROM training) AS base_rate,
           (SELECT (count(*) FILTER (label = 1) + 1) / (count(*) + 2)
            FROM training
            WHERE problem_name IS NOT DISTINCT FROM assigned.problem_name AND box = assigned.box)
               AS step_rate,
           (sum(label) OVER lifetime - label + 1) / (count(*) OVER lifetime + 1) AS own_history
    FROM assigned
    WHERE split_name <> 'cv'
    WINDOW lifetime AS (PARTITION BY student_id ORDER BY event_minute, row_id)
),
ranked AS (
    SELECT *, (rank() OVER by_chance + count(*) OVER by_chance) / 2 AS mid_rank
    FROM predicted UNPIVOT (p FOR predictor IN (base_rate, step_rate, own_history))
    WINDOW by_chance AS (PARTITION BY predictor, split_name ORDER BY p)
)
SELECT predictor, split_name, count(*) AS n_rows, avg(((p >= 0.5) = (label = 1))::INT) AS accuracy,
       avg(-ln(if(label = 1, p, 1 - p))) AS log_loss,
       (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM ranked
GROUP BY predictor, split_name

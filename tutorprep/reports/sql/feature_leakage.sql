WITH binned AS (
    SELECT label, step_order, sex, age::VARCHAR AS age,
           (10 * (problem_pc * (n_prior_session + 1))::BIGINT // (n_prior_session + 1))::VARCHAR
               AS problem_pc,
           (10 * (total_pc * (n_prior + 1))::BIGINT // (n_prior + 1))::VARCHAR AS total_pc,
           (10 * (prior_problem_pc * n_prior_session)::BIGINT // n_prior_session)::VARCHAR
               AS prior_problem_pc,
           (10 * (prior_total_pc * n_prior)::BIGINT // n_prior)::VARCHAR AS prior_total_pc
    FROM ${engineer_features_last_age} JOIN ${prior_accuracy} USING (row_id)
),
per_value AS (
    SELECT feature_name, count(*) AS n, sum(label) AS n_correct
    FROM binned UNPIVOT INCLUDE NULLS (cell FOR feature_name IN (COLUMNS(* EXCLUDE (label))))
    GROUP BY feature_name, cell
)
SELECT feature_name, count(*) AS n_values,
       sum(greatest(n_correct, n - n_correct)) / sum(n) AS purity,
       greatest(sum(n_correct), sum(n - n_correct)) / sum(n) AS baseline
FROM per_value
GROUP BY feature_name

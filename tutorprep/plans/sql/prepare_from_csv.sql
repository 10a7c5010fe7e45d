WITH tutor_log AS MATERIALIZED ${read_log_csv}
SELECT * FROM ${export_datasets}

WITH header_fields AS (
    SELECT file_name, fields, unnest(fields) AS raw_name,
           (generate_subscripts(fields, 1) - 1)::INT AS field_no
    FROM ${export_fields}
    WHERE is_header
),
counted AS (
    SELECT *, if(raw_name = '', 'Unnamed: ' || field_no, raw_name) AS stem,
           row_number() OVER (PARTITION BY file_name, stem ORDER BY raw_name = '', field_no)
               AS use_no,
           [stem || '.' || n FOR n IN range(1, len(fields) + 1)] AS suffixed
    FROM header_fields
),
renamed AS (
    SELECT *,
           CASE
               WHEN use_no = 1 THEN stem
               ELSE [name FOR name IN suffixed IF NOT list_contains(fields, name)][use_no - 1]
           END AS column_name
    FROM counted
)
SELECT file_name, field_no, raw_name, column_name, log_column IS NOT NULL AS expected,
       count(DISTINCT log_column) OVER (PARTITION BY file_name) = 53 AS file_ok
FROM renamed LEFT JOIN ${expected_headers} USING (column_name)

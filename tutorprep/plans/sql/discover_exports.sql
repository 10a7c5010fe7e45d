WITH headers AS MATERIALIZED ${csv_header_names},
cells AS (
    SELECT column_name,
           if(list_contains(${null_markers}, fields[field_no + 1]), NULL, fields[field_no + 1])
               AS cell
    FROM ${export_fields}
    JOIN (SELECT *, count(*) OVER (PARTITION BY file_name) AS width FROM headers) USING (file_name)
    WHERE NOT is_header AND line_text <> '' AND len(fields) <= width
)
SELECT column_name, n_files, count(cells.column_name) AS n_rows, n_rows - count(cell) AS n_nulls,
       count(DISTINCT cell) AS n_distinct,
       count(*) FILTER (regexp_full_match(trim(cell, ' '), '-?[0-9]{1,9}([.][0-9]+)?'))
           AS n_numbers,
       count(*) FILTER (year(try_cast(regexp_extract(
           cell,
           '^([0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?)( |$)',
           1) AS TIMESTAMP)) >= 1) AS n_times,
       CASE
           WHEN n_distinct = 0 THEN 'empty'
           WHEN n_distinct = 1 THEN 'constant'
           WHEN 10 * count(cell) < n_rows THEN 'sparse'
           ELSE 'keep'
       END AS verdict
FROM (SELECT column_name, count(*) AS n_files FROM headers GROUP BY column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name, n_files

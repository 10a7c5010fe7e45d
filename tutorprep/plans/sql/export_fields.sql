-- The fields of every line of the exports, without their quoting.
SELECT file_name, line_no, line_text,
       line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       [if(field[2] = '"',
           replace(regexp_extract(field, '^,"(([^"]|"")*)"', 1), '""', '"')
               || regexp_replace(field, '^,"([^"]|"")*"', ''),
           field[2:])
        FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*")?[^,]*')] AS fields
FROM export_lines

WITH lines AS (
    SELECT file_name, line_no,
        string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), chr(9))
            AS fields
    FROM log_lines
), headings AS (
    SELECT file_name, fields AS header, unnest(fields) AS heading,
        generate_subscripts(fields, 1)::INT AS column_no
    FROM lines WHERE line_no = 1
), cells AS (
    SELECT headings.file_name, column_no, heading, fields[column_no] AS cell
    FROM headings
    LEFT JOIN lines
        ON lines.file_name = headings.file_name AND len(fields) = len(header) AND fields <> header
)
SELECT file_name, column_no, heading, count(cell) AS n_lines,
    count(*) FILTER (cell = '') AS n_empty,
    CASE
        WHEN count(nullif(cell, '')) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(nullif(cell, ''), '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(nullif(cell, ''), '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
        ELSE 'text'
    END AS inferred_type
FROM cells
GROUP BY file_name, column_no, heading

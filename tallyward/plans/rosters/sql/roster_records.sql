-- The non-empty, well-quoted lines as lists of fields, each with its file's header.
WITH records AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)) AS fields
    FROM roster_lines
    WHERE line_text <> '' AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+')
)
SELECT *, first_value(fields) OVER file AS header, row_number() OVER file = 1 AS is_header
FROM records
WINDOW file AS (PARTITION BY file_id ORDER BY line_no)

-- The non-empty lines without a trailing CR, and their cells without enclosing quotes.
csv_lines AS (
    SELECT file_id, line_no, line,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda cell: CASE WHEN regexp_full_match(cell, '"(?:[^"]|"")*"')
                                 THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS cells
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM rating_lines)
    WHERE line <> ''
)

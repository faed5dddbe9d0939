WITH
-- with: csv_lines
,
headers AS (
    SELECT file_id, line_no, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS column_name
    FROM (FROM csv_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id))
),
column_cells AS (
    SELECT h.file_id, column_no, column_name, l.line_no, nullif(l.cells[column_no], '') AS cell
    FROM headers h LEFT JOIN csv_lines l ON l.file_id = h.file_id AND l.line_no > h.line_no
)
SELECT file_id, column_no::INT AS column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL)
                 FILTER (cell IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS n_values, count(line_no) - count(cell) AS n_nulls
FROM column_cells
GROUP BY file_id, column_no, column_name

-- The wire orders' lines, joined up to the next line that starts with an id.
WITH numbered AS (
    SELECT file_name, line_no, line,
           count(*) FILTER (regexp_matches(line, '^[0-9]+\x01'))
               OVER (PARTITION BY file_name ORDER BY line_no) AS record
    FROM lake_lines WHERE folder = 'lake/wires/wire_orders'
)
SELECT file_name, min(line_no) AS first_line_no, count(*) AS line_count,
       string_agg(line, chr(10) ORDER BY line_no) AS record_text,
       len(string_split(record_text, chr(1))) = 7 AS is_complete
FROM numbered GROUP BY file_name, record

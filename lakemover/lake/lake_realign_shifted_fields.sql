-- The card swipes with three fields from the left, three from the right, and the merchant between them.
WITH split AS (
    SELECT file_name, line_no, string_split(line, ',') AS raw
    FROM lake_lines WHERE folder = 'lake/cards/card_swipes'
), aligned AS (
    SELECT *, [nullif(nullif(field, '\N'), 'null')
               FOR field IN raw[:3] || [array_to_string(raw[4:-4], ',')] || raw[-3:]] AS f
    FROM split WHERE len(raw) >= 7
)
SELECT file_name, line_no,
       if(regexp_full_match(f[1], '-?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS swipe_id,
       if(regexp_full_match(f[2], '-?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS card_id,
       f[3] AS swiped_at,
       f[4] AS merchant,
       if(regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?'), try_cast(f[5] AS DOUBLE), NULL) AS amount,
       if(regexp_full_match(f[6], '-?[0-9]+'), try_cast(f[6] AS INTEGER), NULL) AS terminal_no,
       CASE f[7] WHEN 'true' THEN true WHEN 'false' THEN false END AS approved,
       len(raw) > 7 AS realigned
FROM aligned

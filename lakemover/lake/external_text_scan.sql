-- Every line of the card swipes as a typed row.
WITH split AS (
    SELECT file_name, line_no, [nullif(field, '\N') FOR field IN string_split(line, ',')] AS f
    FROM lake_lines WHERE folder = 'lake/cards/card_swipes'
)
SELECT file_name, line_no,
       if(regexp_full_match(f[1], '-?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS swipe_id,
       if(regexp_full_match(f[2], '-?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS card_id,
       f[3] AS swiped_at,
       f[4] AS merchant,
       if(regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?'), try_cast(f[5] AS DOUBLE), NULL) AS amount,
       if(regexp_full_match(f[6], '-?[0-9]+'), try_cast(f[6] AS INTEGER), NULL) AS terminal_no,
       CASE f[7] WHEN 'true' THEN true WHEN 'false' THEN false END AS approved
FROM split

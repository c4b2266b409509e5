-- The wire orders' lines in which every field is null or valid, with their true types.
WITH split AS (
    SELECT file_name, line_no, [nullif(nullif(field, '\N'), 'null') FOR field IN string_split(line, chr(1))] AS f
    FROM lake_lines WHERE folder = 'lake/wires/wire_orders'
), typed AS (
    SELECT file_name, line_no, f,
           if(regexp_full_match(f[1], '-?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS wire_id,
           if(regexp_full_match(f[2], '-?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS payer_id,
           if(regexp_full_match(f[3], '\d{4}-\d\d-\d\d') AND f[3] >= '0001',
              try_cast(f[3] AS DATE), NULL) AS value_date,
           f[4] AS instructions,
           if(regexp_full_match(f[5], '-?\d{1,16}(\.\d{1,2})?'), try_cast(f[5] AS DECIMAL(18, 2)), NULL) AS amount,
           f[6] AS currency,
           if(regexp_full_match(f[7], '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?') AND f[7] >= '0001',
              try_cast(f[7] AS TIMESTAMP), NULL) AS sent_at
    FROM split WHERE len(f) = 7
)
SELECT * EXCLUDE (f) FROM typed
WHERE wire_id IS NOT NULL
  AND (payer_id IS NOT NULL OR coalesce(f[2], '') = '')
  AND (value_date IS NOT NULL OR coalesce(f[3], '') = '')
  AND (amount IS NOT NULL OR coalesce(f[5], '') = '')
  AND (sent_at IS NOT NULL OR coalesce(f[7], '') = '')

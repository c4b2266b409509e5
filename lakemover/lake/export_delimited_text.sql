-- The line of each posting that U+0001-delimited text can hold.
WITH spelled AS (
    SELECT [posting_id::VARCHAR, account_id::VARCHAR, strftime(booked_on, '%Y-%m-%d'),
            regexp_replace(strftime(recorded_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''),
            amount::VARCHAR, currency, channel, memo, is_reversal::VARCHAR] AS fields
    FROM postings
    WHERE len([text FOR text IN [currency, channel, memo] IF regexp_matches(text, '[\x01\r\n]') OR text = '\N']) = 0
)
SELECT array_to_string([coalesce(field, '\N') FOR field IN fields], chr(1)) AS line FROM spelled

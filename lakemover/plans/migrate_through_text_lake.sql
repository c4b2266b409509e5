-- The postings that comma-separated text can hold, with the legacy types.
SELECT posting_id, account_id, strftime(booked_on, '%Y-%m-%d') AS booked_on,
       regexp_replace(strftime(recorded_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', '') AS recorded_at,
       amount::VARCHAR::DOUBLE AS amount, currency, channel, memo, is_reversal
FROM postings
WHERE len([text FOR text IN [currency, channel, memo] IF regexp_matches(text, '[,\r\n]') OR text = '\N']) = 0

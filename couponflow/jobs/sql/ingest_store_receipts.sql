-- Valid in-store lines (a user present), days parsed; malformed days are NULL.
SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
       CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS date_received,
       CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS date_used
FROM store_receipts WHERE user_id IS NOT NULL

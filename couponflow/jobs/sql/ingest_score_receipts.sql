-- Receipts to score with a user, a coupon and a valid receipt day.
SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance, CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS date_received
FROM score_receipts
WHERE user_id IS NOT NULL AND coupon_id IS NOT NULL AND CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END IS NOT NULL

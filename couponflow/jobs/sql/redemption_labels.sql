-- Used flag, days to redemption and 15-day label per valid line.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
)
SELECT row_id, CASE WHEN u IS NOT NULL THEN 1 ELSE 0 END AS used,
       CASE WHEN u IS NULL THEN 0 ELSE u - d END AS use_day,
       CASE WHEN u - d <= 15 THEN 1 ELSE 0 END AS label
FROM lines

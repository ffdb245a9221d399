-- Per coupon receipt: days to the previous (<= 0) and next (>= 0) receipt of the same coupon.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
),
r AS (SELECT row_id, user_id, coupon_id, d FROM lines WHERE coupon_id IS NOT NULL AND d IS NOT NULL)
SELECT row_id, coalesce(lag(d) OVER w - d, 0) AS front_day_get_same, coalesce(lead(d) OVER w - d, 0) AS back_day_get_same
FROM r WINDOW w AS (PARTITION BY user_id, coupon_id ORDER BY d, row_id)

-- Per coupon receipt: the user's receipt-day span divided by the user's receipt count.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
),
r AS (SELECT row_id, user_id, coupon_id, d FROM lines WHERE coupon_id IS NOT NULL AND d IS NOT NULL)
SELECT row_id, user_id, CAST(max(d) OVER (PARTITION BY user_id) - min(d) OVER (PARTITION BY user_id) AS DOUBLE)
       / count(*) OVER (PARTITION BY user_id) AS avg_get_day
FROM r

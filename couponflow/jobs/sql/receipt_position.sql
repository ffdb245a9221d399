-- Per coupon receipt: the user's receipts before and after it, first and last flags.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
),
r AS (SELECT row_id, user_id, coupon_id, d FROM lines WHERE coupon_id IS NOT NULL AND d IS NOT NULL)
SELECT row_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY d, row_id) - 1 AS front_get,
       count(*) OVER (PARTITION BY user_id) - row_number() OVER (PARTITION BY user_id ORDER BY d, row_id) AS back_get,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY d, row_id) = 1 THEN 1 ELSE 0 END AS first,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY d, row_id) = count(*) OVER (PARTITION BY user_id) THEN 1 ELSE 0 END AS last
FROM r

-- Per purchase: days since the user's previous purchase; 0 for users with two or fewer.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
), p AS (SELECT row_id, user_id, u FROM lines WHERE u IS NOT NULL)
SELECT row_id, user_id,
       CASE WHEN count(*) OVER (PARTITION BY user_id) > 2
            THEN coalesce(u - lag(u) OVER (PARTITION BY user_id ORDER BY u, row_id), 0) ELSE 0 END AS gap
FROM p

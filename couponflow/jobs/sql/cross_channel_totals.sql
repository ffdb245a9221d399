-- Per user: coupons received, used and unused, in-store and online added.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
), web AS (
    SELECT user_id, merchant_id, action, coupon_id, discount_rate,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS date_received,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS date_used
    FROM web_actions
),
parts AS (
    SELECT user_id, CASE WHEN coupon_id IS NOT NULL THEN 1 ELSE 0 END AS g, CASE WHEN u IS NOT NULL THEN 1 ELSE 0 END AS us,
           CASE WHEN u IS NULL THEN 1 ELSE 0 END AS nu FROM lines
    UNION ALL
    SELECT user_id, 1, CASE WHEN date_used IS NOT NULL THEN 1 ELSE 0 END, CASE WHEN date_used IS NULL THEN 1 ELSE 0 END
    FROM web WHERE coupon_id IS NOT NULL
    UNION ALL
    SELECT user_id, 0, 0, 0 FROM web WHERE coupon_id IS NULL
)
SELECT user_id, sum(g) AS get, sum(us) AS use, sum(nu) AS nuse_y FROM parts GROUP BY user_id

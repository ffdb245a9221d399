-- Per (user, coupon): receipts, purchases and their ratio.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
)
SELECT user_id, coupon_id, count(*) AS u_c_get, count(*) FILTER (WHERE u IS NOT NULL) AS u_c_use,
       coalesce(CAST(count(*) FILTER (WHERE u IS NOT NULL) AS DOUBLE) / nullif(count(*), 0), 0) AS ratio11
FROM lines WHERE coupon_id IS NOT NULL GROUP BY user_id, coupon_id

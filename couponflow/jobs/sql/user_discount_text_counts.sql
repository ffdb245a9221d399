-- Per (user, discount text as written): purchase and unused lines.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
)
SELECT user_id, discount_rate, count(*) FILTER (WHERE u IS NOT NULL) AS u_c_diff_use_time1,
       count(*) FILTER (WHERE u IS NULL) AS u_c_diff_nuse_time1
FROM lines WHERE discount_rate IS NOT NULL GROUP BY user_id, discount_rate

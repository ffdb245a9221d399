-- Per (coupon, discount text): receipts, purchases, unused and the purchase share.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
)
SELECT coupon_id, discount_rate, count(*) AS c_kind_send_x, count(*) FILTER (WHERE u IS NOT NULL) AS c_kind_send_y,
       count(*) FILTER (WHERE u IS NULL) AS nuse_x, coalesce(CAST(count(*) FILTER (WHERE u IS NOT NULL) AS DOUBLE) / nullif(count(*), 0), 0) AS ratio12
FROM lines WHERE coupon_id IS NOT NULL AND discount_rate IS NOT NULL GROUP BY coupon_id, discount_rate

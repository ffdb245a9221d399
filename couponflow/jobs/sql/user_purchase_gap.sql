-- Per user: (last - first purchase day) / n when n > 2, else 0.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
)
SELECT user_id, CASE WHEN count(u) > 2 THEN CAST(max(u) - min(u) AS DOUBLE) / count(u) ELSE 0 END AS avg_days
FROM lines GROUP BY user_id

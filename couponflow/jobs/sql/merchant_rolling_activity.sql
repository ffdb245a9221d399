-- Every Monday against all lines of the 90 days before it.
WITH lines AS (
    SELECT merchant_id, user_id, coupon_id,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts WHERE user_id IS NOT NULL
), weeks AS (
    SELECT DATE '2016-04-04' + CAST(7 * n AS INTEGER) AS week_start FROM range(13) t(n)
), seen AS (
    SELECT week_start, merchant_id, user_id, coupon_id,
           coalesce(coupon_id IS NOT NULL AND d >= week_start - 90 AND d < week_start, false) AS received,
           coalesce(u >= week_start - 90 AND u < week_start, false) AS bought
    FROM weeks CROSS JOIN lines
)
SELECT week_start, merchant_id,
       count(*) FILTER (received) AS receipts,
       count(*) FILTER (bought) AS purchases,
       count(DISTINCT coupon_id) FILTER (received) AS coupons,
       count(DISTINCT user_id) AS customers,
       count(DISTINCT user_id) FILTER (bought) AS buyers
FROM seen WHERE received OR bought
GROUP BY week_start, merchant_id

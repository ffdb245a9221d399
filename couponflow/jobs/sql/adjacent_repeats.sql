-- Per coupon receipt: neighbours repeating its coupon on the same or another day.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
),
r AS (SELECT row_id, user_id, coupon_id, d FROM lines WHERE coupon_id IS NOT NULL AND d IS NOT NULL),
n AS (SELECT row_id, coupon_id, d, lag(coupon_id) OVER w AS pc, lag(d) OVER w AS pd, lead(coupon_id) OVER w AS nc, lead(d) OVER w AS nd
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY d, row_id))
SELECT row_id,
       CASE WHEN (pc = coupon_id AND pd = d) OR (nc = coupon_id AND nd = d) THEN 1 ELSE 0 END AS same_day,
       CASE WHEN pc = coupon_id OR (nc = coupon_id AND nd <> d) THEN 1 ELSE 0 END AS same_cou
FROM n

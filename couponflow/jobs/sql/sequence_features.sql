-- All 13 receipt-sequence columns per coupon receipt.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
),
r AS (SELECT row_id, user_id, coupon_id, d FROM lines WHERE coupon_id IS NOT NULL AND d IS NOT NULL),
n AS (
    SELECT row_id, user_id, coupon_id, d,
           row_number() OVER w - 1 AS front_get,
           count(*) OVER (PARTITION BY user_id) - row_number() OVER w AS back_get,
           lag(coupon_id) OVER w AS pc, lag(d) OVER w AS pd, lead(coupon_id) OVER w AS nc, lead(d) OVER w AS nd,
           CAST(max(d) OVER (PARTITION BY user_id) - min(d) OVER (PARTITION BY user_id) AS DOUBLE)
               / count(*) OVER (PARTITION BY user_id) AS avg_get_day,
           row_number() OVER wc - 1 AS front_same,
           count(*) OVER (PARTITION BY user_id, coupon_id) - row_number() OVER wc AS back_same,
           coalesce(lag(d) OVER wc - d, 0) AS front_day_get_same,
           coalesce(lead(d) OVER wc - d, 0) AS back_day_get_same
    FROM r
    WINDOW w AS (PARTITION BY user_id ORDER BY d, row_id), wc AS (PARTITION BY user_id, coupon_id ORDER BY d, row_id)
)
SELECT row_id, user_id, coupon_id, d AS date_received, front_get, back_get,
       CASE WHEN front_get = 0 THEN 1 ELSE 0 END AS first, CASE WHEN back_get = 0 THEN 1 ELSE 0 END AS last,
       coalesce(d - pd, 0) AS front_time, coalesce(nd - d, 0) AS back_time,
       CASE WHEN (pc = coupon_id AND pd = d) OR (nc = coupon_id AND nd = d) THEN 1 ELSE 0 END AS same_day,
       CASE WHEN pc = coupon_id OR (nc = coupon_id AND nd <> d) THEN 1 ELSE 0 END AS same_cou,
       front_same, back_same, front_day_get_same, back_day_get_same, avg_get_day
FROM n

-- Per merchant among fold-1 label rows: distinct coupons and distinct customers.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
),
lab AS (SELECT * FROM lines WHERE d BETWEEN DATE '2016-04-14' AND DATE '2016-05-13')
SELECT merchant_id, count(DISTINCT coupon_id) AS l_s_c_kind, count(DISTINCT user_id) AS l_s_c_u_kind FROM lab GROUP BY merchant_id

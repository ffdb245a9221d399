-- Per (user, coupon) among fold-1 label rows with a coupon: rows and share of the user's rows.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
),
lab AS (SELECT * FROM lines WHERE d BETWEEN DATE '2016-04-14' AND DATE '2016-05-13'), c AS (SELECT * FROM lab WHERE coupon_id IS NOT NULL)
SELECT user_id, coupon_id, count(*) AS l_u_get_x,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY user_id) AS ratio_y
FROM c GROUP BY user_id, coupon_id

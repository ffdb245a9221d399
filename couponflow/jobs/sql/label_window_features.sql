-- All 20 label-window columns per fold-1 label row.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
),
lab AS (SELECT * FROM lines WHERE d BETWEEN DATE '2016-04-14' AND DATE '2016-05-13'),
u AS (SELECT user_id, count(*) AS l_u_get_y, count(DISTINCT coupon_id) AS l_u_kind_sum, count(DISTINCT merchant_id) AS l_s_sum
      FROM lab GROUP BY user_id),
uc AS (SELECT user_id, coupon_id, count(*) AS l_u_get_x
       FROM lab WHERE coupon_id IS NOT NULL GROUP BY user_id, coupon_id),
ud AS (SELECT user_id, d, count(*) AS l_u_dday_get, count(DISTINCT coupon_id) AS l_u_dget_y FROM lab GROUP BY user_id, d),
udc AS (SELECT user_id, d, coupon_id, count(*) AS l_u_s_c_d FROM lab WHERE coupon_id IS NOT NULL GROUP BY user_id, d, coupon_id),
um AS (SELECT user_id, merchant_id, count(*) AS l_same_s,
              CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY user_id) AS ratio
       FROM lab GROUP BY user_id, merchant_id),
m AS (SELECT merchant_id, count(DISTINCT coupon_id) AS l_s_c_kind, count(DISTINCT user_id) AS l_s_c_u_kind FROM lab GROUP BY merchant_id),
mc AS (SELECT merchant_id, coupon_id, count(*) AS l_s_c_same FROM lab WHERE coupon_id IS NOT NULL GROUP BY merchant_id, coupon_id)
SELECT lab.row_id, lab.user_id, lab.merchant_id, lab.coupon_id, lab.d AS date_received,
       uc.l_u_get_x, u.l_u_kind_sum, u.l_u_get_y, ud.l_u_dday_get, u.l_u_kind_sum AS l_u_dget_x, ud.l_u_dget_y,
       udc.l_u_s_c_d, u.l_u_get_y AS l_cou_sum, uc.l_u_get_x AS l_c_get_same_times, um.l_same_s, u.l_s_sum,
       ud.l_u_dday_get AS l_same_c_day_x, udc.l_u_s_c_d AS l_same_c_day_y, u.l_u_kind_sum AS l_c_kind,
       m.l_s_c_kind, mc.l_s_c_same, m.l_s_c_u_kind, m.l_s_c_kind AS s_c_kind, CAST(uc.l_u_get_x AS DOUBLE) / u.l_u_get_y AS ratio_y, um.ratio
FROM lab
LEFT JOIN u ON u.user_id = lab.user_id
LEFT JOIN uc ON uc.user_id = lab.user_id AND uc.coupon_id = lab.coupon_id
LEFT JOIN ud ON ud.user_id = lab.user_id AND ud.d = lab.d
LEFT JOIN udc ON udc.user_id = lab.user_id AND udc.d = lab.d AND udc.coupon_id = lab.coupon_id
LEFT JOIN um ON um.user_id = lab.user_id AND um.merchant_id = lab.merchant_id
LEFT JOIN m ON m.merchant_id = lab.merchant_id
LEFT JOIN mc ON mc.merchant_id = lab.merchant_id AND mc.coupon_id = lab.coupon_id

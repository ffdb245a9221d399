-- Per (user, merchant): counts and shares of the user's and merchant's totals.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
),
um AS (SELECT user_id, merchant_id, count(*) AS a, count(*) FILTER (WHERE u IS NULL) AS nuse,
              count(*) FILTER (WHERE u IS NOT NULL) AS use FROM lines GROUP BY user_id, merchant_id),
us AS (SELECT user_id, sum(use) AS su, sum(nuse) AS sn FROM um GROUP BY user_id),
ms AS (SELECT merchant_id, sum(use) AS mu, sum(nuse) AS mn FROM um GROUP BY merchant_id)
SELECT user_id, merchant_id, a AS u_s_get, nuse AS u_s_nuse, use AS u_s_use, coalesce(CAST(use AS DOUBLE) / nullif(a, 0), 0) AS ratio5,
       coalesce(CAST(nuse AS DOUBLE) / nullif(sn, 0), 0) AS ratio6, coalesce(CAST(use AS DOUBLE) / nullif(su, 0), 0) AS ratio7, coalesce(CAST(use AS DOUBLE) / nullif(mu, 0), 0) AS ratio8, coalesce(CAST(nuse AS DOUBLE) / nullif(mn, 0), 0) AS ratio9
FROM um JOIN us USING (user_id) JOIN ms USING (merchant_id)

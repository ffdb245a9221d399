-- All 18 merchant columns over the whole in-store log.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
),
hist AS (
    SELECT *, coalesce(distance, 11) AS dis,
           CASE WHEN u IS NULL THEN 0 ELSE u - d END AS use_day,
           CASE WHEN u - d <= 15 THEN 1 ELSE 0 END AS label,
           round_even(CASE WHEN strpos(discount_rate, ':') > 0 THEN 1 - try_cast(trim(substr(discount_rate, strpos(discount_rate, ':') + 1)) AS DOUBLE) / nullif(try_cast(trim(substr(discount_rate, 1, strpos(discount_rate, ':') - 1)) AS DOUBLE), 0) ELSE try_cast(trim(discount_rate) AS DOUBLE) END, 5) AS rate,
           u IS NOT NULL AS used, coupon_id IS NOT NULL AS sent
    FROM lines
),
k AS (SELECT *, coalesce(CAST(coupon_id AS VARCHAR), 'none') AS kind FROM hist),
c AS (
    SELECT merchant_id, count(*) AS a, count(*) FILTER (WHERE used) AS nu, count(*) FILTER (WHERE NOT used) AS nn,
           max(rate) AS s_max_discount, min(rate) AS s_min_discount, avg(rate) AS s_avg_discount,
           count(DISTINCT user_id) FILTER (WHERE used) AS buyers,
           count(DISTINCT kind) AS kinds, count(DISTINCT kind) FILTER (WHERE used) AS kinds_used,
           max(dis) AS s_max_dis, min(dis) AS s_min_dis, avg(dis) AS s_avg_dis,
           count(*) FILTER (WHERE used AND NOT sent AND label = 1) AS ord15,
           avg(use_day) FILTER (WHERE sent) AS s_use_day
    FROM k GROUP BY merchant_id
)
SELECT merchant_id, a AS s_cou_get, nu AS s_cou_use, nn AS s_cou_nuse, coalesce(CAST(nu AS DOUBLE) / nullif(a, 0), 0) AS ratio3,
       s_max_discount, s_min_discount, s_avg_discount, buyers AS s_use_cus, coalesce(CAST(nu AS DOUBLE) / nullif(buyers, 0), 0) AS s_cus_avguse,
       kinds AS s_cou_kind, kinds_used AS s_diff_cou, coalesce(CAST(kinds_used AS DOUBLE) / nullif(kinds, 0), 0) AS ratio4,
       s_max_dis, s_min_dis, s_avg_dis, nu AS s_shop, ord15 AS s_ord_shop, s_use_day
FROM c

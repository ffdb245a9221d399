-- Per user: distinct merchants overall, bought at and received coupons from.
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
           round_even(CASE WHEN strpos(discount_rate, ':') > 0 THEN 1 - try_cast(trim(substr(discount_rate, strpos(discount_rate, ':') + 1)) AS DOUBLE) / nullif(try_cast(trim(substr(discount_rate, 1, strpos(discount_rate, ':') - 1)) AS DOUBLE), 0) ELSE try_cast(trim(discount_rate) AS DOUBLE) END, 5) AS rate
    FROM lines
),
c AS (SELECT user_id, count(DISTINCT merchant_id) AS a,
             count(DISTINCT merchant_id) FILTER (WHERE u IS NOT NULL) AS used_m,
             count(DISTINCT merchant_id) FILTER (WHERE coupon_id IS NOT NULL) AS sent_m,
             count(*) FILTER (WHERE u IS NOT NULL) AS used
      FROM hist GROUP BY user_id)
SELECT user_id, a AS u_get_cou, used_m AS u_get_use, coalesce(CAST(used_m AS DOUBLE) / nullif(a, 0), 0) AS ratio2, sent_m AS u_c_diff_s,
       coalesce(CAST(used_m AS DOUBLE) / nullif(sent_m, 0), 0) AS ratio16, coalesce(CAST(used AS DOUBLE) / nullif(used_m, 0), 0) AS s_c_avg_use
FROM c

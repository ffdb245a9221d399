-- Per coupon: issue days, purchases, unused receipts, mean lag, median purchase distance.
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
)
SELECT coupon_id, quantile_cont(dis, 0.5) FILTER (WHERE u IS NOT NULL) AS u_use_med_dis,
       count(DISTINCT d) AS c_send_times, count(*) FILTER (WHERE u IS NOT NULL) AS c_use_times,
       coalesce(CAST(count(*) FILTER (WHERE u IS NOT NULL) AS DOUBLE) / nullif(count(DISTINCT d), 0), 0) AS ratio10,
       count(*) FILTER (WHERE u IS NULL) AS c_nuse, avg(use_day) AS c_avg_cost_day
FROM hist WHERE coupon_id IS NOT NULL GROUP BY coupon_id

-- All 37 behaviour columns per user over the whole in-store log.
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
c AS (
    SELECT user_id,
           quantile_cont(dis, 0.5) AS u_med_dis,
           max(use_day) AS u_max_day, min(use_day) AS u_min_day, avg(use_day) AS u_mean_day,
           quantile_cont(use_day, 0.5) AS u_med_day,
           count(*) AS a, count(*) FILTER (WHERE used) AS nu, count(*) FILTER (WHERE NOT used) AS nn,
           count(*) FILTER (WHERE used AND NOT sent) AS ord,
           count(*) FILTER (WHERE used AND NOT sent AND label = 1) AS ord15,
           count(*) FILTER (WHERE used AND sent AND label = 1) AS red,
           count(*) FILTER (WHERE sent) AS ns,
           coalesce(sum(rate) FILTER (WHERE used), 0) AS rate_sum,
           coalesce(sum(dis) FILTER (WHERE used), 0) AS dis_sum,
           count(DISTINCT merchant_id) FILTER (WHERE used) AS m_used,
           count(DISTINCT merchant_id) AS m_all,
           count(DISTINCT merchant_id) FILTER (WHERE sent) AS m_sent,
           count(DISTINCT coupon_id) AS kinds,
           max(dis) FILTER (WHERE used) AS u_max_dis, min(dis) FILTER (WHERE used) AS u_min_dis,
           avg(dis) FILTER (WHERE used) AS u_avg_dis_y,
           max(rate) FILTER (WHERE used) AS u_max_count, min(rate) FILTER (WHERE used) AS u_min_count,
           avg(rate) FILTER (WHERE used) AS u_avg_count,
           count(u) AS n_days, max(u) AS last_day, min(u) AS first_day
    FROM hist GROUP BY user_id
)
SELECT user_id, u_med_dis, u_max_day, u_min_day, u_mean_day, u_med_day, u_mean_day AS avg_use_day,
       a AS u_cou_sum, nu AS u_used_sum, nn AS u_nused_sum, coalesce(CAST(nu AS DOUBLE) / nullif(nn, 0), 0) AS ratio_x, coalesce(CAST(nu AS DOUBLE) / nullif(a, 0), 0) AS ratio1,
       ord AS u_ord, nu AS u_all, coalesce(CAST(nu AS DOUBLE) / nullif(nu, 0), 0) AS u_use_ratio, coalesce(CAST(rate_sum AS DOUBLE) / nullif(nu, 0), 0) AS u_avg_cou,
       coalesce(CAST(dis_sum AS DOUBLE) / nullif(nu, 0), 0) AS u_avg_dis_x, m_used AS u_get_use, m_all AS u_get_cou, coalesce(CAST(m_used AS DOUBLE) / nullif(m_all, 0), 0) AS ratio2,
       u_max_dis, u_min_dis, u_avg_dis_y, u_max_count, u_min_count, u_avg_count,
       ord15 / 15.0 AS u_avg_ord_x, red / 15.0 AS u_avg_ord_y, red AS u_use,
       coalesce(CAST(red AS DOUBLE) / nullif(nu, 0), 0) AS ratio13, coalesce(CAST(red AS DOUBLE) / nullif(nn, 0), 0) AS ratio14, coalesce(CAST(red AS DOUBLE) / nullif(ns, 0), 0) AS ratio15,
       coalesce(CAST(a AS DOUBLE) / nullif(kinds, 0), 0) AS u_avg_use_kind,
       CASE WHEN n_days > 2 THEN CAST(last_day - first_day AS DOUBLE) / n_days ELSE 0 END AS avg_days,
       m_sent AS u_c_diff_s, m_used AS u_s_diff_use, coalesce(CAST(m_used AS DOUBLE) / nullif(m_sent, 0), 0) AS ratio16, coalesce(CAST(nu AS DOUBLE) / nullif(m_used, 0), 0) AS s_c_avg_use
FROM c

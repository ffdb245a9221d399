-- Per user: counts of lines, purchases and 15-day redemptions with ratios.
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
k AS (SELECT user_id, count(DISTINCT coupon_id) AS kinds FROM hist GROUP BY user_id),
c AS (SELECT user_id, count(*) AS a, count(*) FILTER (WHERE u IS NOT NULL) AS used,
             count(*) FILTER (WHERE u IS NULL) AS unused, count(*) FILTER (WHERE coupon_id IS NOT NULL) AS sent,
             count(*) FILTER (WHERE u IS NOT NULL AND coupon_id IS NULL) AS ord,
             count(*) FILTER (WHERE u IS NOT NULL AND coupon_id IS NOT NULL AND label = 1) AS red
      FROM hist GROUP BY user_id)
SELECT user_id, a AS u_cou_sum, used AS u_used_sum, unused AS u_nused_sum,
       coalesce(CAST(used AS DOUBLE) / nullif(unused, 0), 0) AS ratio_x, coalesce(CAST(used AS DOUBLE) / nullif(a, 0), 0) AS ratio1, ord AS u_ord, red AS u_use,
       coalesce(CAST(red AS DOUBLE) / nullif(used, 0), 0) AS ratio13, coalesce(CAST(red AS DOUBLE) / nullif(unused, 0), 0) AS ratio14, coalesce(CAST(red AS DOUBLE) / nullif(sent, 0), 0) AS ratio15,
       red / 15.0 AS u_avg_ord_y, coalesce(CAST(a AS DOUBLE) / nullif(kinds, 0), 0) AS u_avg_use_kind
FROM c JOIN k USING (user_id)

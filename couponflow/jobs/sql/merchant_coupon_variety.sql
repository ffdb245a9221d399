-- Per merchant: distinct coupon kinds issued and bought; no coupon is one more kind.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
), k AS (SELECT *, coalesce(CAST(coupon_id AS VARCHAR), 'none') AS kind FROM lines)
SELECT merchant_id, count(DISTINCT kind) AS s_cou_kind, count(DISTINCT kind) FILTER (WHERE u IS NOT NULL) AS s_diff_cou,
       coalesce(CAST(count(DISTINCT kind) FILTER (WHERE u IS NOT NULL) AS DOUBLE) / nullif(count(DISTINCT kind), 0), 0) AS ratio4
FROM k GROUP BY merchant_id

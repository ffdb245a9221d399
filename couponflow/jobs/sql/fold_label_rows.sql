-- Labelled receipts of both training folds.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
)
SELECT 1 AS fold, row_id, user_id, coupon_id, CASE WHEN u - d <= 15 THEN 1 ELSE 0 END AS label FROM lines WHERE (d BETWEEN DATE '2016-04-14' AND DATE '2016-05-13')
UNION ALL
SELECT 2, row_id, user_id, coupon_id, CASE WHEN u - d <= 15 THEN 1 ELSE 0 END FROM lines WHERE (d BETWEEN DATE '2016-05-15' AND DATE '2016-06-13')

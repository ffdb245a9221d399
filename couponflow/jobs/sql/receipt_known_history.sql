-- Every receipt against all earlier receipts of its user, merchant and coupon.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
), receipts AS (
    SELECT *, CASE WHEN u - d <= 15 THEN 1 ELSE 0 END AS label FROM lines
    WHERE user_id IS NOT NULL AND coupon_id IS NOT NULL AND d IS NOT NULL
), by_user AS (
    SELECT a.row_id, count(*) AS received, count(*) FILTER (b.label = 1 AND b.u < a.d) AS redeemed
    FROM receipts a JOIN receipts b ON a.user_id = b.user_id AND b.d < a.d GROUP BY a.row_id
), by_merchant AS (
    SELECT a.row_id, count(*) AS received, count(*) FILTER (b.label = 1 AND b.u < a.d) AS redeemed
    FROM receipts a JOIN receipts b ON a.merchant_id = b.merchant_id AND b.d < a.d GROUP BY a.row_id
), by_coupon AS (
    SELECT a.row_id, count(*) AS received, count(*) FILTER (b.label = 1 AND b.u < a.d) AS redeemed
    FROM receipts a JOIN receipts b ON a.coupon_id = b.coupon_id AND b.d < a.d GROUP BY a.row_id
)
SELECT r.row_id, user_id, merchant_id, coupon_id, d AS date_received, label,
       coalesce(x.received, 0) AS user_received, coalesce(x.redeemed, 0) AS user_redeemed,
       coalesce(x.redeemed / x.received, 0) AS user_share,
       coalesce(y.received, 0) AS merchant_received, coalesce(y.redeemed, 0) AS merchant_redeemed,
       coalesce(y.redeemed / y.received, 0) AS merchant_share,
       coalesce(z.received, 0) AS coupon_received, coalesce(z.redeemed, 0) AS coupon_redeemed,
       coalesce(z.redeemed / z.received, 0) AS coupon_share
FROM receipts r LEFT JOIN by_user x ON r.row_id = x.row_id LEFT JOIN by_merchant y ON r.row_id = y.row_id
LEFT JOIN by_coupon z ON r.row_id = z.row_id

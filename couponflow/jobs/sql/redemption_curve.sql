-- Receipts at risk and redeemed on each day since receipt, counted line by line.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
), observed AS (
    SELECT merchant_id, u IS NOT NULL AS redeemed,
           CASE WHEN u IS NOT NULL THEN greatest(u - d, 0) ELSE (SELECT max(u) FROM lines) - d END AS lasted
    FROM lines WHERE user_id IS NOT NULL AND coupon_id IS NOT NULL AND d <= (SELECT max(u) FROM lines)
), days AS (
    SELECT DISTINCT merchant_id, lasted AS day FROM observed WHERE redeemed
), counts AS (
    SELECT days.merchant_id, day, count(*) AS at_risk, count(*) FILTER (redeemed AND lasted = day) AS redeemed
    FROM days JOIN observed ON days.merchant_id = observed.merchant_id AND lasted >= day GROUP BY ALL
)
SELECT merchant_id, CAST(day AS INT) AS day, at_risk, redeemed,
       1 - product(1 - redeemed / at_risk) OVER (PARTITION BY merchant_id ORDER BY day) AS redeemed_share
FROM counts

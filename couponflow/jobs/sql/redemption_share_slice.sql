-- Fold-1 receipts with their label and the user's fold-1 history 15-day redemption share.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
),
h AS (SELECT user_id,
             count(*) FILTER (WHERE coupon_id IS NOT NULL AND u IS NOT NULL AND u - d <= 15) AS red,
             count(*) FILTER (WHERE coupon_id IS NOT NULL) AS sent
      FROM lines WHERE (d BETWEEN DATE '2016-01-01' AND DATE '2016-03-30' OR u BETWEEN DATE '2016-01-01' AND DATE '2016-04-14') GROUP BY user_id)
SELECT l.row_id, l.user_id, l.coupon_id, l.d AS date_received,
       CASE WHEN l.u - l.d <= 15 THEN 1 ELSE 0 END AS label,
       coalesce(CAST(h.red AS DOUBLE) / nullif(h.sent, 0), 0) AS ratio15
FROM lines l LEFT JOIN h USING (user_id)
WHERE (l.d BETWEEN DATE '2016-04-14' AND DATE '2016-05-13')

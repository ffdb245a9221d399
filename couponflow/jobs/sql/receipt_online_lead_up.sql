-- Every receipt against all earlier online lines of its user.
WITH receipts AS (
    SELECT 'store' AS log, row_id, user_id, coupon_id, date_received FROM store_receipts
    UNION ALL SELECT 'score', row_id, user_id, coupon_id, date_received FROM score_receipts
), asked AS (
    SELECT log, row_id, user_id,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d
    FROM receipts WHERE user_id IS NOT NULL AND coupon_id IS NOT NULL
), online AS (
    SELECT user_id, action, coalesce(
               CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END,
               CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END
           ) AS day
    FROM web_actions
)
SELECT a.log, a.row_id,
       count(*) FILTER (o.day >= a.d - 15) AS actions,
       count(*) FILTER (o.day >= a.d - 15 AND o.action = 1) AS purchases,
       count(*) FILTER (o.day >= a.d - 15 AND o.action = 2) AS claims,
       max(o.day) AS last_action_day,
       max(o.day) FILTER (o.action = 1) AS last_purchase_day
FROM asked a LEFT JOIN online o ON o.user_id = a.user_id AND o.day < a.d
WHERE a.d IS NOT NULL
GROUP BY a.log, a.row_id

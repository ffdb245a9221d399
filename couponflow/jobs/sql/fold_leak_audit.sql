-- Per training fold: history rows, label rows, positives, rows in both.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
)
SELECT 1 AS fold, count(*) FILTER (WHERE (d BETWEEN DATE '2016-01-01' AND DATE '2016-03-30' OR u BETWEEN DATE '2016-01-01' AND DATE '2016-04-14')) AS history_rows, count(*) FILTER (WHERE (d BETWEEN DATE '2016-04-14' AND DATE '2016-05-13')) AS label_rows,
       count(*) FILTER (WHERE (d BETWEEN DATE '2016-04-14' AND DATE '2016-05-13') AND u - d <= 15) AS positives, count(*) FILTER (WHERE (d BETWEEN DATE '2016-01-01' AND DATE '2016-03-30' OR u BETWEEN DATE '2016-01-01' AND DATE '2016-04-14') AND (d BETWEEN DATE '2016-04-14' AND DATE '2016-05-13')) AS shared_rows
FROM lines
UNION ALL
SELECT 2, count(*) FILTER (WHERE (d BETWEEN DATE '2016-02-01' AND DATE '2016-04-30' OR u BETWEEN DATE '2016-02-01' AND DATE '2016-05-15')), count(*) FILTER (WHERE (d BETWEEN DATE '2016-05-15' AND DATE '2016-06-13')),
       count(*) FILTER (WHERE (d BETWEEN DATE '2016-05-15' AND DATE '2016-06-13') AND u - d <= 15), count(*) FILTER (WHERE (d BETWEEN DATE '2016-02-01' AND DATE '2016-04-30' OR u BETWEEN DATE '2016-02-01' AND DATE '2016-05-15') AND (d BETWEEN DATE '2016-05-15' AND DATE '2016-06-13'))
FROM lines

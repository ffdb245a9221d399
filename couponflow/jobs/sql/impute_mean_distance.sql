-- Unknown distance replaced by the mean distance rounded to one decimal.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
), m AS (SELECT round_even(avg(distance), 1) AS m FROM lines)
SELECT row_id, coalesce(CAST(distance AS DOUBLE), m) AS distance FROM lines, m

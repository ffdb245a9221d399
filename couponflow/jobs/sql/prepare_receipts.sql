-- Valid in-store lines with filled distance and calendar columns of the receipt day.
WITH lines AS (
    SELECT row_id, user_id, merchant_id, coupon_id, discount_rate, distance,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(date_used, '[0-9]{8}') THEN CAST(try_strptime(date_used, '%Y%m%d') AS DATE) END AS u
    FROM store_receipts
    WHERE user_id IS NOT NULL
), cal AS (SELECT day, max(is_workday) AS w FROM work_calendar GROUP BY day)
SELECT row_id, d AS date_received, coalesce(distance, 11) AS distance, coalesce(isodow(d), 3) AS week, coalesce(day(d), 0) AS month_day, CASE WHEN d IS NULL THEN 0 WHEN cal.w IS NOT NULL THEN cal.w WHEN isodow(d) <= 5 THEN 1 ELSE 0 END AS work_day
FROM lines LEFT JOIN cal ON cal.day = lines.d

-- Receipts to score with filled distance, calendar columns and the yyyyMMdd day key.
WITH s AS (SELECT row_id, distance, CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d FROM score_receipts), cal AS (SELECT day, max(is_workday) AS w FROM work_calendar GROUP BY day)
SELECT row_id, coalesce(distance, 11) AS distance, coalesce(isodow(d), 3) AS week, coalesce(day(d), 0) AS month_day, CASE WHEN d IS NULL THEN 0 WHEN cal.w IS NOT NULL THEN cal.w WHEN isodow(d) <= 5 THEN 1 ELSE 0 END AS work_day, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_out
FROM s LEFT JOIN cal ON cal.day = s.d

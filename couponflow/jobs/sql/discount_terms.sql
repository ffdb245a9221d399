-- Each distinct discount text of both logs, parsed.
WITH t AS (SELECT discount_rate FROM store_receipts UNION SELECT discount_rate FROM score_receipts)
SELECT discount_rate,
       round_even(CASE WHEN strpos(discount_rate, ':') > 0 THEN 1 - try_cast(trim(substr(discount_rate, strpos(discount_rate, ':') + 1)) AS DOUBLE) / nullif(try_cast(trim(substr(discount_rate, 1, strpos(discount_rate, ':') - 1)) AS DOUBLE), 0) ELSE try_cast(trim(discount_rate) AS DOUBLE) END, 5) AS rate,
       CASE WHEN strpos(discount_rate, ':') > 0 THEN 1 ELSE 0 END AS is_threshold,
       CASE WHEN strpos(discount_rate, ':') > 0 THEN try_cast(trim(substr(discount_rate, 1, strpos(discount_rate, ':') - 1)) AS DOUBLE) ELSE 0 END AS threshold,
       CASE WHEN strpos(discount_rate, ':') > 0 THEN try_cast(trim(substr(discount_rate, strpos(discount_rate, ':') + 1)) AS DOUBLE) ELSE 0 END AS reduction
FROM t

-- Both distribution functions of each feature at every value that occurs.
WITH long AS (
    SELECT feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, 1 AS train
    FROM (SELECT COLUMNS('^f[0-9]+$') FROM train_features) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
    UNION ALL
    SELECT feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, 0 AS train
    FROM (SELECT COLUMNS('^f[0-9]+$') FROM score_features) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
), curves AS (
    SELECT feature, value,
           sum(train) OVER (PARTITION BY feature ORDER BY value) / nullif(sum(train) OVER (PARTITION BY feature), 0)
           - sum(1 - train) OVER (PARTITION BY feature ORDER BY value) / nullif(sum(1 - train) OVER (PARTITION BY feature), 0) AS apart
    FROM long WHERE value IS NOT NULL
)
SELECT l.feature, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) FILTER (train = 1) AS train_null_share,
       avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) FILTER (train = 0) AS score_null_share,
       (SELECT max(abs(apart)) FROM curves c WHERE c.feature = l.feature) AS drift
FROM long l GROUP BY l.feature

-- Sum-based chi-square of each prebuilt feature against the label.
WITH dedup AS (SELECT DISTINCT f01, f02, f03, f04, f05, f06, f07, f08, f09, f10, f11, f12, f13, f14, f15, f16, f17, f18, f19, f20, f21, f22, f23, f24, f25, f26, f27, f28, f29, f30, f31, f32, f33, f34, f35, f36, f37, f38, f39, f40, label FROM train_features),
rows_ AS (SELECT abs(coalesce(f01, 0)) AS f01, abs(coalesce(f02, 0)) AS f02, abs(coalesce(f03, 0)) AS f03, abs(coalesce(f04, 0)) AS f04, abs(coalesce(f05, 0)) AS f05, abs(coalesce(f06, 0)) AS f06, abs(coalesce(f07, 0)) AS f07, abs(coalesce(f08, 0)) AS f08, abs(coalesce(f09, 0)) AS f09, abs(coalesce(f10, 0)) AS f10, abs(coalesce(f11, 0)) AS f11, abs(coalesce(f12, 0)) AS f12, abs(coalesce(f13, 0)) AS f13, abs(coalesce(f14, 0)) AS f14, abs(coalesce(f15, 0)) AS f15, abs(coalesce(f16, 0)) AS f16, abs(coalesce(f17, 0)) AS f17, abs(coalesce(f18, 0)) AS f18, abs(coalesce(f19, 0)) AS f19, abs(coalesce(f20, 0)) AS f20, abs(coalesce(f21, 0)) AS f21, abs(coalesce(f22, 0)) AS f22, abs(coalesce(f23, 0)) AS f23, abs(coalesce(f24, 0)) AS f24, abs(coalesce(f25, 0)) AS f25, abs(coalesce(f26, 0)) AS f26, abs(coalesce(f27, 0)) AS f27, abs(coalesce(f28, 0)) AS f28, abs(coalesce(f29, 0)) AS f29, abs(coalesce(f30, 0)) AS f30, abs(coalesce(f31, 0)) AS f31, abs(coalesce(f32, 0)) AS f32, abs(coalesce(f33, 0)) AS f33, abs(coalesce(f34, 0)) AS f34, abs(coalesce(f35, 0)) AS f35, abs(coalesce(f36, 0)) AS f36, abs(coalesce(f37, 0)) AS f37, abs(coalesce(f38, 0)) AS f38, abs(coalesce(f39, 0)) AS f39, abs(coalesce(f40, 0)) AS f40, label FROM dedup),
long AS (UNPIVOT rows_ ON f01, f02, f03, f04, f05, f06, f07, f08, f09, f10, f11, f12, f13, f14, f15, f16, f17, f18, f19, f20, f21, f22, f23, f24, f25, f26, f27, f28, f29, f30, f31, f32, f33, f34, f35, f36, f37, f38, f39, f40 INTO NAME feature VALUE v),
per_class AS (SELECT feature, label, count(*) AS nk, sum(v) AS ok FROM long GROUP BY feature, label),
tot AS (SELECT feature, sum(ok) AS t, sum(nk) AS n FROM per_class GROUP BY feature),
scores AS (
    SELECT p.feature, CASE WHEN t.t = 0 THEN NULL ELSE sum(power(p.ok - t.t * p.nk / t.n, 2) / (t.t * p.nk / t.n)) END AS score
    FROM per_class p JOIN tot t USING (feature) GROUP BY p.feature, t.t
)
SELECT feature, score FROM scores

-- Distinct (features, label) of both folds, then absolute values (NULL stays NULL).
WITH d AS (SELECT DISTINCT f01, f02, f03, f04, f05, f06, f07, f08, f09, f10, f11, f12, f13, f14, f15, f16, f17, f18, f19, f20, f21, f22, f23, f24, f25, f26, f27, f28, f29, f30, f31, f32, f33, f34, f35, f36, f37, f38, f39, f40, label FROM train_features)
SELECT abs(f01) AS f01, abs(f02) AS f02, abs(f03) AS f03, abs(f04) AS f04, abs(f05) AS f05, abs(f06) AS f06, abs(f07) AS f07, abs(f08) AS f08, abs(f09) AS f09, abs(f10) AS f10, abs(f11) AS f11, abs(f12) AS f12, abs(f13) AS f13, abs(f14) AS f14, abs(f15) AS f15, abs(f16) AS f16, abs(f17) AS f17, abs(f18) AS f18, abs(f19) AS f19, abs(f20) AS f20, abs(f21) AS f21, abs(f22) AS f22, abs(f23) AS f23, abs(f24) AS f24, abs(f25) AS f25, abs(f26) AS f26, abs(f27) AS f27, abs(f28) AS f28, abs(f29) AS f29, abs(f30) AS f30, abs(f31) AS f31, abs(f32) AS f32, abs(f33) AS f33, abs(f34) AS f34, abs(f35) AS f35, abs(f36) AS f36, abs(f37) AS f37, abs(f38) AS f38, abs(f39) AS f39, abs(f40) AS f40, label FROM d

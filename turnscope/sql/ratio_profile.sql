, long AS (
  SELECT r.ratio, r.v FROM flight_features,
  LATERAL (VALUES ('wheelchair_ratio', wheelchair_ratio), ('umnr_ratio', umnr_ratio), ('medical_ratio', medical_ratio),
                  ('blind_ratio', blind_ratio), ('deaf_ratio', deaf_ratio), ('pet_ratio', pet_ratio)) r(ratio, v)
)
SELECT ratio, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.9) AS p90
FROM long GROUP BY ratio

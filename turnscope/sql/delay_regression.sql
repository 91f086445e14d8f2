, m AS (
  SELECT count(*) AS n, var_pop(special_needs_ratio) AS a, covar_pop(special_needs_ratio, pax_load_factor) AS b,
         var_pop(pax_load_factor) AS c, covar_pop(special_needs_ratio, departure_delay_minutes) AS u,
         covar_pop(pax_load_factor, departure_delay_minutes) AS v
  FROM flight_features
  WHERE special_needs_ratio IS NOT NULL AND pax_load_factor IS NOT NULL AND departure_delay_minutes IS NOT NULL
)
SELECT CAST(n AS BIGINT) AS n,
       CASE WHEN n <= 5 THEN NULL ELSE (c * u - b * v) / (a * c - b * b) END AS delay_coeff_special_needs,
       CASE WHEN n <= 5 THEN NULL ELSE (a * v - b * u) / (a * c - b * b) END AS delay_coeff_load_factor
FROM m

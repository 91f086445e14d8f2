, slope AS (
  SELECT CASE WHEN count(*) <= 5 THEN NULL WHEN min(pax_load_factor) = max(pax_load_factor) THEN 0.0
              ELSE covar_pop(departure_delay_minutes, pax_load_factor) / var_pop(pax_load_factor) END AS load_vs_delay_slope
  FROM flight_features WHERE pax_load_factor IS NOT NULL AND departure_delay_minutes IS NOT NULL
), m AS (
  SELECT count(*) AS n, var_pop(special_needs_ratio) AS a, covar_pop(special_needs_ratio, pax_load_factor) AS b,
         var_pop(pax_load_factor) AS c, covar_pop(special_needs_ratio, departure_delay_minutes) AS u,
         covar_pop(pax_load_factor, departure_delay_minutes) AS v
  FROM flight_features
  WHERE special_needs_ratio IS NOT NULL AND pax_load_factor IS NOT NULL AND departure_delay_minutes IS NOT NULL
), base AS (
  SELECT avg(departure_delay_minutes) AS avg_departure_delay_minutes,
         100.0 * avg(CASE WHEN departure_delay_minutes > 0 THEN 1.0 WHEN departure_delay_minutes IS NOT NULL THEN 0.0 END) AS pct_departures_late,
         CAST(count(*) FILTER (WHERE scheduled_ground_time_minutes <= minimum_turn_minutes + 10) AS BIGINT) AS n_flights_tight_turn,
         100.0 * count(*) FILTER (WHERE scheduled_ground_time_minutes <= minimum_turn_minutes + 10) / nullif(count(*), 0) AS pct_flights_tight_turn,
         avg(CASE WHEN total_bags > 0 THEN transfer_bags / total_bags END) AS avg_transfer_bag_ratio,
         avg(pax_load_factor) AS avg_load_factor
  FROM flight_features
)
SELECT base.*, slope.load_vs_delay_slope,
  CASE WHEN m.n <= 5 THEN NULL ELSE (m.c * m.u - m.b * m.v) / (m.a * m.c - m.b * m.b) END AS delay_coeff_special_needs,
  CASE WHEN m.n <= 5 THEN NULL ELSE (m.a * m.v - m.b * m.u) / (m.a * m.c - m.b * m.b) END AS delay_coeff_load_factor,
  (SELECT struct_pack(count := CAST(count(wheelchair_ratio) AS BIGINT), mean := avg(wheelchair_ratio), std := stddev_samp(wheelchair_ratio), min := min(wheelchair_ratio), max := max(wheelchair_ratio), p50 := quantile_cont(wheelchair_ratio, 0.5), p90 := quantile_cont(wheelchair_ratio, 0.9)) FROM flight_features) AS wheelchair_ratio,
  (SELECT struct_pack(count := CAST(count(umnr_ratio) AS BIGINT), mean := avg(umnr_ratio), std := stddev_samp(umnr_ratio), min := min(umnr_ratio), max := max(umnr_ratio), p50 := quantile_cont(umnr_ratio, 0.5), p90 := quantile_cont(umnr_ratio, 0.9)) FROM flight_features) AS umnr_ratio,
  (SELECT struct_pack(count := CAST(count(medical_ratio) AS BIGINT), mean := avg(medical_ratio), std := stddev_samp(medical_ratio), min := min(medical_ratio), max := max(medical_ratio), p50 := quantile_cont(medical_ratio, 0.5), p90 := quantile_cont(medical_ratio, 0.9)) FROM flight_features) AS medical_ratio,
  (SELECT struct_pack(count := CAST(count(blind_ratio) AS BIGINT), mean := avg(blind_ratio), std := stddev_samp(blind_ratio), min := min(blind_ratio), max := max(blind_ratio), p50 := quantile_cont(blind_ratio, 0.5), p90 := quantile_cont(blind_ratio, 0.9)) FROM flight_features) AS blind_ratio,
  (SELECT struct_pack(count := CAST(count(deaf_ratio) AS BIGINT), mean := avg(deaf_ratio), std := stddev_samp(deaf_ratio), min := min(deaf_ratio), max := max(deaf_ratio), p50 := quantile_cont(deaf_ratio, 0.5), p90 := quantile_cont(deaf_ratio, 0.9)) FROM flight_features) AS deaf_ratio,
  (SELECT struct_pack(count := CAST(count(pet_ratio) AS BIGINT), mean := avg(pet_ratio), std := stddev_samp(pet_ratio), min := min(pet_ratio), max := max(pet_ratio), p50 := quantile_cont(pet_ratio, 0.5), p90 := quantile_cont(pet_ratio, 0.9)) FROM flight_features) AS pet_ratio
FROM base, slope, m

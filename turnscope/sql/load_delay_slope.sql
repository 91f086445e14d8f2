SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) <= 5 THEN NULL WHEN min(pax_load_factor) = max(pax_load_factor) THEN 0.0
            ELSE covar_pop(departure_delay_minutes, pax_load_factor) / var_pop(pax_load_factor) END AS load_vs_delay_slope
FROM flight_features WHERE pax_load_factor IS NOT NULL AND departure_delay_minutes IS NOT NULL

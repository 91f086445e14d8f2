SELECT pax_load_factor, departure_delay_minutes, CAST(count(*) AS BIGINT) AS n
FROM flight_features WHERE pax_load_factor IS NOT NULL AND departure_delay_minutes IS NOT NULL GROUP BY ALL

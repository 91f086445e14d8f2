SELECT CAST(count(*) FILTER (WHERE COALESCE(ssr_total > 10, false)) AS BIGINT) AS n_high,
       CAST(count(*) FILTER (WHERE NOT COALESCE(ssr_total > 10, false)) AS BIGINT) AS n_other,
       avg(departure_delay_minutes) FILTER (WHERE COALESCE(ssr_total > 10, false))
         - avg(departure_delay_minutes) FILTER (WHERE NOT COALESCE(ssr_total > 10, false)) AS gap_minutes
FROM flight_features

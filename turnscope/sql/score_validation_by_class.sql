SELECT difficulty_class, CAST(count(*) AS BIGINT) AS flights,
       avg(departure_delay_minutes) AS avg_departure_delay_minutes,
       avg(arrival_delay_minutes) AS avg_arrival_delay_minutes,
       100.0 * avg(CASE WHEN departure_delay_minutes > 0 THEN 1.0 WHEN departure_delay_minutes IS NOT NULL THEN 0.0 END) AS pct_departures_late
FROM daily_scores GROUP BY difficulty_class

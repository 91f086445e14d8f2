SELECT CAST(count(*) FILTER (WHERE scheduled_ground_time_minutes <= minimum_turn_minutes + 10) AS BIGINT) AS n_flights_tight_turn,
       100.0 * count(*) FILTER (WHERE scheduled_ground_time_minutes <= minimum_turn_minutes + 10) / nullif(count(*), 0) AS pct_flights_tight_turn
FROM flight_features

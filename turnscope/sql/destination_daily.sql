SELECT day, scheduled_arrival_station_code, CAST(count(*) AS BIGINT) AS flights, avg(difficulty_score) AS avg_difficulty,
       100.0 * count(*) FILTER (WHERE difficulty_class = 'Difficult') / count(*) AS pct_difficult
FROM daily_scores GROUP BY day, scheduled_arrival_station_code

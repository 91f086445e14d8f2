, looked AS (
  SELECT s.difficulty_score, s.difficulty_class, a.iso_country_code
  FROM daily_scores s LEFT JOIN airports a ON s.scheduled_arrival_station_code = a.airport_iata_code
)
SELECT iso_country_code, CAST(count(*) AS BIGINT) AS flights, avg(difficulty_score) AS avg_difficulty,
       100.0 * count(*) FILTER (WHERE difficulty_class = 'Difficult') / count(*) AS pct_difficult
FROM looked GROUP BY iso_country_code

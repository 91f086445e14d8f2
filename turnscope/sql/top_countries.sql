, looked AS (
  SELECT s.difficulty_score, s.difficulty_class, a.iso_country_code
  FROM daily_scores s LEFT JOIN airports a ON s.scheduled_arrival_station_code = a.airport_iata_code
), summary AS (
  SELECT iso_country_code, avg(difficulty_score) AS avg_difficulty,
         100.0 * count(*) FILTER (WHERE difficulty_class = 'Difficult') / count(*) AS pct_difficult
  FROM looked GROUP BY iso_country_code
)
SELECT CAST(row_number() OVER (ORDER BY avg_difficulty DESC NULLS LAST, iso_country_code ASC NULLS LAST) AS INTEGER) AS position,
       iso_country_code, avg_difficulty, pct_difficult
FROM summary QUALIFY position <= 5

, looked AS (
  SELECT s.difficulty_score, a.iso_country_code
  FROM daily_scores s LEFT JOIN airports a ON s.scheduled_arrival_station_code = a.airport_iata_code
), summary AS (SELECT iso_country_code, avg(difficulty_score) AS avg_difficulty FROM looked GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY avg_difficulty DESC NULLS LAST, iso_country_code ASC NULLS LAST) AS INTEGER) AS position,
       iso_country_code, avg_difficulty
FROM summary QUALIFY position <= 10

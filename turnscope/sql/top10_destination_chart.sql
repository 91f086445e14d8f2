, means AS (SELECT scheduled_arrival_station_code, avg(difficulty_score) AS avg_difficulty FROM daily_scores GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY avg_difficulty DESC NULLS LAST, scheduled_arrival_station_code ASC NULLS LAST) AS INTEGER) AS position,
       scheduled_arrival_station_code, avg_difficulty
FROM means QUALIFY position <= 10

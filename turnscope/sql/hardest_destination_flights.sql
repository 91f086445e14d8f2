, means AS (SELECT scheduled_arrival_station_code, avg(difficulty_score) AS avg_difficulty
            FROM daily_scores WHERE scheduled_arrival_station_code IS NOT NULL GROUP BY 1),
top AS (SELECT scheduled_arrival_station_code FROM means
        ORDER BY avg_difficulty DESC NULLS LAST, scheduled_arrival_station_code LIMIT 5)
SELECT company_id, flight_number, scheduled_departure_date_local, scheduled_departure_station_code,
       scheduled_arrival_station_code, day, difficulty_score, difficulty_class
FROM daily_scores WHERE scheduled_arrival_station_code IN (SELECT scheduled_arrival_station_code FROM top)

SELECT company_id, flight_number, scheduled_departure_date_local, scheduled_departure_station_code,
       scheduled_arrival_station_code, day, difficulty_score, daily_rank, difficulty_class
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY day ORDER BY difficulty_score DESC NULLS LAST, company_id ASC NULLS LAST, flight_number ASC NULLS LAST,
      scheduled_departure_date_local ASC NULLS LAST, scheduled_departure_station_code ASC NULLS LAST,
      scheduled_arrival_station_code ASC NULLS LAST) AS rn
  FROM daily_scores WHERE day IS NOT NULL
) t WHERE rn <= 15

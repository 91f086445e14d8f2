SELECT s.company_id, s.flight_number, s.scheduled_departure_date_local, s.scheduled_departure_station_code,
       s.scheduled_arrival_station_code, s.day, s.difficulty_score, s.difficulty_class, a.iso_country_code
FROM daily_scores s LEFT JOIN airports a ON s.scheduled_arrival_station_code = a.airport_iata_code

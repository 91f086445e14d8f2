SELECT company_id, flight_number, parsed_date AS scheduled_departure_date_local, scheduled_departure_station_code,
       scheduled_arrival_station_code, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct_rows
FROM (
  SELECT company_id, flight_number,
         CASE WHEN regexp_matches(scheduled_departure_date_local, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
              THEN TRY_CAST(substr(scheduled_departure_date_local, 1, 10) AS DATE) END AS parsed_date,
         scheduled_departure_date_local, scheduled_departure_station_code, scheduled_arrival_station_code,
         scheduled_departure_datetime_local, scheduled_arrival_datetime_local, actual_departure_datetime_local,
         actual_arrival_datetime_local, total_seats, scheduled_ground_time_minutes, actual_ground_time_minutes,
         minimum_turn_minutes, count(*) AS copies
  FROM flight_legs GROUP BY ALL
) r
GROUP BY company_id, flight_number, parsed_date, scheduled_departure_station_code, scheduled_arrival_station_code
HAVING sum(copies) >= 2

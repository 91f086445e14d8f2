, fk AS (SELECT DISTINCT company_id, flight_number, scheduled_departure_date_local,
               scheduled_departure_station_code, scheduled_arrival_station_code FROM clean_flights),
bk AS (SELECT 'bookings' AS source, company_id, flight_number, scheduled_departure_date_local,
              scheduled_departure_station_code, scheduled_arrival_station_code, CAST(count(*) AS BIGINT) AS n_rows
       FROM conformed GROUP BY ALL),
gk AS (SELECT 'bags' AS source, company_id, flight_number, scheduled_departure_date_local,
              scheduled_departure_station_code, scheduled_arrival_station_code, CAST(count(*) AS BIGINT) AS n_rows
       FROM bag_transfer_flags GROUP BY ALL),
keys AS (SELECT * FROM bk UNION ALL SELECT * FROM gk)
SELECT * FROM keys k WHERE NOT EXISTS (
  SELECT 1 FROM fk f WHERE f.company_id IS NOT DISTINCT FROM k.company_id AND f.flight_number IS NOT DISTINCT FROM k.flight_number
    AND f.scheduled_departure_date_local IS NOT DISTINCT FROM k.scheduled_departure_date_local
    AND f.scheduled_departure_station_code IS NOT DISTINCT FROM k.scheduled_departure_station_code
    AND f.scheduled_arrival_station_code IS NOT DISTINCT FROM k.scheduled_arrival_station_code)

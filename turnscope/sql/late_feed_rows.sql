, departed AS (
  SELECT f.company_id, f.flight_number, f.scheduled_departure_date_local, f.scheduled_departure_station_code,
         f.scheduled_arrival_station_code,
         min(epoch_us(f.actual_departure_datetime_local) - c.utc_offset_minutes * 60000000) AS departed
  FROM clean f JOIN station_clocks c ON c.station_code = f.scheduled_departure_station_code
  GROUP BY ALL
),
feed_rows AS (
  SELECT 'bookings' AS feed, row_number() OVER () AS id, company_id, flight_number,
    CASE WHEN regexp_matches(scheduled_departure_date_local, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
         THEN TRY_CAST(substr(scheduled_departure_date_local, 1, 10) AS DATE) END AS day,
    scheduled_departure_station_code, scheduled_arrival_station_code, epoch_us(extracted_at) AS arrived
  FROM booking_legs
  UNION ALL
  SELECT 'bags', row_number() OVER (), company_id, flight_number,
    CASE WHEN regexp_matches(scheduled_departure_date_local, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
         THEN TRY_CAST(substr(scheduled_departure_date_local, 1, 10) AS DATE) END,
    scheduled_departure_station_code, scheduled_arrival_station_code, epoch_us(received_at)
  FROM bag_tags
),
timed AS (
  SELECT r.feed, r.day, r.arrived, d.departed
  FROM feed_rows r LEFT JOIN departed d
    ON d.company_id IS NOT DISTINCT FROM r.company_id AND d.flight_number IS NOT DISTINCT FROM r.flight_number
   AND d.scheduled_departure_date_local IS NOT DISTINCT FROM r.day
   AND d.scheduled_departure_station_code IS NOT DISTINCT FROM r.scheduled_departure_station_code
   AND d.scheduled_arrival_station_code IS NOT DISTINCT FROM r.scheduled_arrival_station_code
  UNION ALL
  SELECT 'remarks', t.day, t.arrived, min(d.departed)
  FROM (SELECT row_number() OVER () AS id, record_locator, flight_number,
               CASE WHEN regexp_matches(scheduled_departure_date_local, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
                    THEN TRY_CAST(substr(scheduled_departure_date_local, 1, 10) AS DATE) END AS day,
               epoch_us(created_at) AS arrived
        FROM ssr_remarks) t
  LEFT JOIN distinct_booking_legs l
    ON l.record_locator IS NOT DISTINCT FROM t.record_locator AND l.flight_number IS NOT DISTINCT FROM t.flight_number
   AND l.scheduled_departure_date_local IS NOT DISTINCT FROM t.day
  LEFT JOIN departed d
    ON d.company_id IS NOT DISTINCT FROM l.company_id AND d.flight_number IS NOT DISTINCT FROM l.flight_number
   AND d.scheduled_departure_date_local IS NOT DISTINCT FROM l.scheduled_departure_date_local
   AND d.scheduled_departure_station_code IS NOT DISTINCT FROM l.scheduled_departure_station_code
   AND d.scheduled_arrival_station_code IS NOT DISTINCT FROM l.scheduled_arrival_station_code
  GROUP BY t.id, t.day, t.arrived
)
SELECT feed, day, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE arrived > departed) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE departed IS NULL) AS BIGINT) AS unknown_rows,
       max(arrived - departed) FILTER (WHERE arrived > departed) / 60000000.0 AS max_late_minutes
FROM timed GROUP BY feed, day

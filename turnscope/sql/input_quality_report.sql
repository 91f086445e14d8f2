, quality AS (
SELECT 'flight_legs' AS table_name, 'scheduled_departure_date_local' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE scheduled_departure_date_local IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE scheduled_departure_date_local IS NOT NULL AND (NOT regexp_matches(scheduled_departure_date_local, '^\d{4}-\d{2}-\d{2}([ T].*)?$') OR TRY_CAST(substr(scheduled_departure_date_local, 1, 10) AS DATE) IS NULL)) AS BIGINT) AS n_bad
FROM flight_legs
UNION ALL
SELECT 'flight_legs' AS table_name, 'scheduled_departure_datetime_local' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE scheduled_departure_datetime_local IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE scheduled_departure_datetime_local IS NOT NULL AND (NOT regexp_matches(scheduled_departure_datetime_local, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') OR TRY_CAST(replace(scheduled_departure_datetime_local, 'T', ' ') AS TIMESTAMP) IS NULL)) AS BIGINT) AS n_bad
FROM flight_legs
UNION ALL
SELECT 'flight_legs' AS table_name, 'scheduled_arrival_datetime_local' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE scheduled_arrival_datetime_local IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE scheduled_arrival_datetime_local IS NOT NULL AND (NOT regexp_matches(scheduled_arrival_datetime_local, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') OR TRY_CAST(replace(scheduled_arrival_datetime_local, 'T', ' ') AS TIMESTAMP) IS NULL)) AS BIGINT) AS n_bad
FROM flight_legs
UNION ALL
SELECT 'flight_legs' AS table_name, 'actual_departure_datetime_local' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE actual_departure_datetime_local IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE actual_departure_datetime_local IS NOT NULL AND (NOT regexp_matches(actual_departure_datetime_local, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') OR TRY_CAST(replace(actual_departure_datetime_local, 'T', ' ') AS TIMESTAMP) IS NULL)) AS BIGINT) AS n_bad
FROM flight_legs
UNION ALL
SELECT 'flight_legs' AS table_name, 'actual_arrival_datetime_local' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE actual_arrival_datetime_local IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE actual_arrival_datetime_local IS NOT NULL AND (NOT regexp_matches(actual_arrival_datetime_local, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') OR TRY_CAST(replace(actual_arrival_datetime_local, 'T', ' ') AS TIMESTAMP) IS NULL)) AS BIGINT) AS n_bad
FROM flight_legs
UNION ALL
SELECT 'flight_legs' AS table_name, 'total_seats' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE total_seats IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE total_seats IS NOT NULL AND NOT regexp_matches(total_seats, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) AS BIGINT) AS n_bad
FROM flight_legs
UNION ALL
SELECT 'flight_legs' AS table_name, 'scheduled_ground_time_minutes' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE scheduled_ground_time_minutes IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE scheduled_ground_time_minutes IS NOT NULL AND NOT regexp_matches(scheduled_ground_time_minutes, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) AS BIGINT) AS n_bad
FROM flight_legs
UNION ALL
SELECT 'flight_legs' AS table_name, 'actual_ground_time_minutes' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE actual_ground_time_minutes IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE actual_ground_time_minutes IS NOT NULL AND NOT regexp_matches(actual_ground_time_minutes, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) AS BIGINT) AS n_bad
FROM flight_legs
UNION ALL
SELECT 'flight_legs' AS table_name, 'minimum_turn_minutes' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE minimum_turn_minutes IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE minimum_turn_minutes IS NOT NULL AND NOT regexp_matches(minimum_turn_minutes, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) AS BIGINT) AS n_bad
FROM flight_legs
UNION ALL
SELECT 'booking_legs' AS table_name, 'scheduled_departure_date_local' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE scheduled_departure_date_local IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE scheduled_departure_date_local IS NOT NULL AND (NOT regexp_matches(scheduled_departure_date_local, '^\d{4}-\d{2}-\d{2}([ T].*)?$') OR TRY_CAST(substr(scheduled_departure_date_local, 1, 10) AS DATE) IS NULL)) AS BIGINT) AS n_bad
FROM booking_legs
UNION ALL
SELECT 'booking_legs' AS table_name, 'total_pax' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE total_pax IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE total_pax IS NOT NULL AND false) AS BIGINT) AS n_bad
FROM booking_legs
UNION ALL
SELECT 'booking_legs' AS table_name, 'lap_infant_count' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE lap_infant_count IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE lap_infant_count IS NOT NULL AND false) AS BIGINT) AS n_bad
FROM booking_legs
UNION ALL
SELECT 'bag_tags' AS table_name, 'scheduled_departure_date_local' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE scheduled_departure_date_local IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE scheduled_departure_date_local IS NOT NULL AND (NOT regexp_matches(scheduled_departure_date_local, '^\d{4}-\d{2}-\d{2}([ T].*)?$') OR TRY_CAST(substr(scheduled_departure_date_local, 1, 10) AS DATE) IS NULL)) AS BIGINT) AS n_bad
FROM bag_tags
UNION ALL
SELECT 'ssr_remarks' AS table_name, 'scheduled_departure_date_local' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE scheduled_departure_date_local IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE scheduled_departure_date_local IS NOT NULL AND (NOT regexp_matches(scheduled_departure_date_local, '^\d{4}-\d{2}-\d{2}([ T].*)?$') OR TRY_CAST(substr(scheduled_departure_date_local, 1, 10) AS DATE) IS NULL)) AS BIGINT) AS n_bad
FROM ssr_remarks
)
SELECT * FROM quality

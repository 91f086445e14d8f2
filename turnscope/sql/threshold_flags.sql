SELECT company_id, flight_number, scheduled_departure_date_local, scheduled_departure_station_code,
       scheduled_arrival_station_code, day,
       departure_delay_minutes > 0 AS is_late,
       scheduled_ground_time_minutes <= minimum_turn_minutes + 10 AS is_tight_turn,
       transfer_bag_ratio > 0.3 AS is_high_transfer,
       ssr_total > 10 AS is_high_ssr
FROM flight_features

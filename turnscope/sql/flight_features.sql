SELECT company_id, flight_number, scheduled_departure_date_local, scheduled_departure_station_code,
       scheduled_arrival_station_code, day, slack_minutes, neg_slack_minutes, pax_load_factor, transfer_bag_ratio,
       special_needs_numer, special_needs_ratio, wheelchair_ratio, umnr_ratio, medical_ratio, blind_ratio,
       deaf_ratio, pet_ratio, departure_delay_minutes, arrival_delay_minutes
FROM flight_features

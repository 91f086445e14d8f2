SELECT company_id, flight_number, scheduled_departure_date_local, scheduled_departure_station_code,
       scheduled_arrival_station_code, day, neg_slack_minutes_pr, pax_load_factor_pr, transfer_bag_ratio_pr,
       special_needs_ratio_pr, difficulty_score, daily_rank, difficulty_class
FROM daily_scores

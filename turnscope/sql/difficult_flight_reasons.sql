, contributions AS (
  SELECT *, greatest(0.25 * neg_slack_minutes_pr, 0.25 * pax_load_factor_pr, 0.25 * transfer_bag_ratio_pr, 0.25 * special_needs_ratio_pr) AS most
  FROM daily_scores WHERE difficulty_class = 'Difficult'
)
SELECT company_id, flight_number, scheduled_departure_date_local, scheduled_departure_station_code,
       scheduled_arrival_station_code, day, difficulty_score,
       CASE WHEN difficulty_score = 0 THEN NULL
            WHEN 0.25 * neg_slack_minutes_pr = most THEN 'Tight turns / negative slack'
            WHEN 0.25 * pax_load_factor_pr = most THEN 'High passenger load factor'
            WHEN 0.25 * transfer_bag_ratio_pr = most THEN 'High transfer bag ratio'
            ELSE 'High special needs ratio' END AS reason,
       CASE WHEN difficulty_score <> 0 THEN most / difficulty_score END AS share
FROM contributions

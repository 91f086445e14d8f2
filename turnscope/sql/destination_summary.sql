SELECT scheduled_arrival_station_code, CAST(count(*) AS BIGINT) AS flights, avg(difficulty_score) AS avg_difficulty,
       100.0 * count(*) FILTER (WHERE difficulty_class = 'Difficult') / count(*) AS pct_difficult,
       avg(neg_slack_minutes) AS avg_neg_slack, avg(transfer_bag_ratio) AS avg_transfer_bag_ratio,
       avg(special_needs_ratio) AS avg_special_needs_ratio, avg(pax_load_factor) AS avg_pax_load_factor
FROM daily_scores GROUP BY scheduled_arrival_station_code

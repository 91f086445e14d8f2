, rows AS (SELECT * FROM daily_scores WHERE neg_slack_minutes IS NOT NULL AND pax_load_factor IS NOT NULL
           AND transfer_bag_ratio IS NOT NULL AND special_needs_ratio IS NOT NULL AND difficulty_score IS NOT NULL),
st AS (SELECT avg(neg_slack_minutes) m1, stddev_pop(neg_slack_minutes) s1, min(neg_slack_minutes) < max(neg_slack_minutes) v1,
              avg(pax_load_factor) m2, stddev_pop(pax_load_factor) s2, min(pax_load_factor) < max(pax_load_factor) v2,
              avg(transfer_bag_ratio) m3, stddev_pop(transfer_bag_ratio) s3, min(transfer_bag_ratio) < max(transfer_bag_ratio) v3,
              avg(special_needs_ratio) m4, stddev_pop(special_needs_ratio) s4, min(special_needs_ratio) < max(special_needs_ratio) v4
       FROM rows)
SELECT company_id, flight_number, scheduled_departure_date_local, scheduled_departure_station_code,
       scheduled_arrival_station_code, day,
       CASE WHEN v1 THEN (neg_slack_minutes - m1) / s1 ELSE 0.0 END AS neg_slack_minutes_z,
       CASE WHEN v2 THEN (pax_load_factor - m2) / s2 ELSE 0.0 END AS pax_load_factor_z,
       CASE WHEN v3 THEN (transfer_bag_ratio - m3) / s3 ELSE 0.0 END AS transfer_bag_ratio_z,
       CASE WHEN v4 THEN (special_needs_ratio - m4) / s4 ELSE 0.0 END AS special_needs_ratio_z
FROM rows, st

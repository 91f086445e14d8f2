SELECT CAST(count(*) FILTER (WHERE COALESCE(transfer_bag_ratio > 0.3, false)) AS BIGINT) AS n_high,
       CAST(count(*) FILTER (WHERE NOT COALESCE(transfer_bag_ratio > 0.3, false)) AS BIGINT) AS n_other,
       avg(departure_delay_minutes) FILTER (WHERE COALESCE(transfer_bag_ratio > 0.3, false))
         - avg(departure_delay_minutes) FILTER (WHERE NOT COALESCE(transfer_bag_ratio > 0.3, false)) AS gap_minutes
FROM flight_features

SELECT avg(CASE WHEN total_bags > 0 THEN transfer_bags / total_bags END) AS avg_transfer_bag_ratio FROM flight_assembly

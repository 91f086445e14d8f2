SELECT transfer_bag_ratio, difficulty_score, CAST(count(*) AS BIGINT) AS n
FROM daily_scores WHERE transfer_bag_ratio IS NOT NULL AND difficulty_score IS NOT NULL GROUP BY ALL

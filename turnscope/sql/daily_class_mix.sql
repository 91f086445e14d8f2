SELECT day, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE difficulty_class = 'Easy') AS BIGINT) AS easy,
       CAST(count(*) FILTER (WHERE difficulty_class = 'Medium') AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE difficulty_class = 'Difficult') AS BIGINT) AS difficult,
       CAST(count(*) FILTER (WHERE difficulty_class IS NULL) AS BIGINT) AS unclassed
FROM daily_scores GROUP BY day

, vals AS (SELECT departure_delay_minutes AS v FROM flight_features WHERE departure_delay_minutes IS NOT NULL),
rng AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
        FROM vals HAVING count(*) > 0),
bins AS (SELECT CAST(b AS INTEGER) AS bin,
                lo + (b - 1) * ((hi - lo) / 30.0) AS lo,
                CASE WHEN b = 30 THEN hi ELSE lo + b * ((hi - lo) / 30.0) END AS hi
         FROM rng, range(1, 31) t(b))
SELECT bins.bin, bins.lo, bins.hi,
       CAST((SELECT count(*) FROM vals WHERE v >= bins.lo AND (v < bins.hi OR (bins.bin = 30 AND v <= bins.hi))) AS BIGINT) AS n
FROM bins

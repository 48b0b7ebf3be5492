SELECT pickup::DATE AS pickup_date,
       IF(pickup IS NOT NULL AND paid BETWEEN 0 AND 1000 AND fare >= 0
          AND coalesce(miles, 0) BETWEEN 0 AND 100, 'accepted', 'quarantined') AS outcome,
       count(*) AS trips, round(sum(paid), 2)::DOUBLE AS revenue
FROM feed_trip
GROUP BY ALL

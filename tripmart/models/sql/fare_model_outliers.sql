-- Regressing on distance, then on what distance leaves of the minutes, gives the joint fit.
WITH metered AS (
    SELECT trip_id, trip_distance AS x, minutes, fare_amount FROM trip
    WHERE ratecodeid = 1 AND x > 0 AND x < 100 AND minutes > 0 AND minutes < 180
      AND fare_amount > 0 AND fare_amount < 1000
), by_distance AS (
    SELECT *,
           regr_intercept(fare_amount, x) OVER () + regr_slope(fare_amount, x) OVER () * x AS part,
           minutes - regr_intercept(minutes, x) OVER () - regr_slope(minutes, x) OVER () * x AS y
    FROM metered
), fitted AS (
    SELECT trip_id, fare_amount, part + regr_slope(fare_amount, y) OVER () * y AS expected_fare
    FROM by_distance WHERE isfinite(y)
    QUALIFY var_pop(y) OVER () > 1e-12 * var_pop(minutes) OVER ()
)
SELECT *, sqrt(avg((fare_amount - expected_fare) ^ 2) OVER ()) AS rmse
FROM fitted
QUALIFY abs(fare_amount - expected_fare) > greatest(3 * rmse, 0.01)

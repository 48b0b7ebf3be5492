-- Reads the star once, into two small summaries from which the other scripts answer nearly
-- everything. Sums are decimals, so they are exact and can be added up further.

-- For the few statements that need single trips but no times, and so no large join.
-- name: trip_measures
CREATE OR REPLACE VIEW vw_trip_measures AS
SELECT trip_id, datetime_id, passenger_count, trip_distance, tip_amount, total_amount
FROM fact_table
LEFT JOIN passenger_count_dim USING (passenger_count_id)
LEFT JOIN trip_distance_dim USING (trip_distance_id);

-- name: subtotals
CREATE OR REPLACE VIEW vw_subtotals AS
SELECT to_date(tpep_pickup_datetime) AS trip_date, pick_hour, vendorid, payment_type_name,
       rate_code_name, passenger_count, trip_distance IS NOT NULL AS has_distance,
       count(*) AS n,
       sum(CAST(total_amount AS DECIMAL(28, 10))) AS paid, count(total_amount) AS n_paid,
       sum(CAST(tip_amount AS DECIMAL(28, 10))) AS tip, count(tip_amount) AS n_tip,
       sum(CAST(trip_distance AS DECIMAL(28, 10))) AS miles, count(trip_distance) AS n_miles,
       sum(CAST(fare_amount AS DECIMAL(28, 10))) AS fare,
       count_if(tip_amount > 0) AS n_tipped,
       sum(try_divide(100 * tip_amount, fare_amount)) AS tip_pct,
       count(try_divide(100 * tip_amount, fare_amount)) AS n_tip_pct,
       sum(try_divide(total_amount, trip_distance)) AS per_mile,
       count(try_divide(total_amount, trip_distance)) AS n_per_mile
FROM vw_trip_details
GROUP BY ALL;

-- name: amounts
CREATE OR REPLACE VIEW vw_amounts AS
SELECT total_amount AS amount, count(*) AS n FROM fact_table GROUP BY ALL;

-- The exact amount at every whole percentile. Ranks are counted within each dollar and then raised
-- by the dollars below it, so no task has to sort all amounts. Each amount is offered only to the
-- percentiles next to its own ranks.
-- name: percentiles
CREATE OR REPLACE VIEW vw_percentiles AS
WITH priced AS (
    SELECT *, floor(amount) AS dollar FROM vw_amounts WHERE amount IS NOT NULL
), dollars AS (
    SELECT dollar, sum(sum(n)) OVER (ORDER BY dollar) - sum(n) AS below,
           sum(sum(n)) OVER () - 1 AS last_rank
    FROM priced GROUP BY dollar
), ranked AS (
    SELECT amount, n, last_rank,
           below + sum(n) OVER (PARTITION BY dollar ORDER BY amount) - n AS rank
    FROM priced JOIN dollars USING (dollar)
), neighbours AS (
    SELECT share, share * last_rank % 100 / 100 AS fraction,
           max(amount) FILTER (WHERE rank <= share * last_rank DIV 100) AS lower,
           max(amount) FILTER (WHERE rank <= share * last_rank DIV 100 + 1) AS upper
    FROM ranked
    LATERAL VIEW explode(sequence(
        greatest(100 * (rank - 1) DIV greatest(last_rank, 1), 0),
        least(100 * (rank + n) DIV greatest(last_rank, 1), 100)
    )) AS share
    GROUP BY share, last_rank
)
SELECT share, lower + (upper - lower) * fraction AS amount FROM neighbours;

-- name: ratio_function
CREATE OR REPLACE FUNCTION ratio(part DOUBLE, whole DOUBLE) RETURNS DOUBLE
RETURN round(round(try_divide(part, whole), 10), 2);

-- name: cache_subtotals
CACHE TABLE vw_subtotals;

-- name: cache_amounts
CACHE TABLE vw_amounts;

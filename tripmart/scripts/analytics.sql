-- Distributions, trends and patterns.

-- name: revenue_statistics
WITH totals AS (
    SELECT zeroifnull(sum(n)) AS n, sum(paid) AS paid, sum(n_paid) AS n_paid FROM vw_subtotals
), centred AS (
    SELECT *, amount - (SELECT try_divide(paid, n_paid) FROM totals) AS offset FROM vw_amounts
), figures AS (
    SELECT *,
           (SELECT (sum(offset * offset * n) AS squares, min(amount) AS low, max(amount) AS high)
            FROM centred) AS spread,
           (SELECT map_from_entries(collect_list((share, amount))) FROM vw_percentiles) AS at_share
    FROM totals
)
SELECT n AS total_trips, round(paid, 2) AS total_revenue, ratio(paid, n_paid) AS mean_revenue,
       ratio(sqrt(spread.squares), sqrt(n_paid - 1)) AS std_dev_revenue,
       round(spread.low, 2) AS min_revenue, round(spread.high, 2) AS max_revenue,
       ratio(at_share[50], 1) AS median_revenue,
       ratio(at_share[25], 1) AS q1_revenue,
       ratio(at_share[75], 1) AS q3_revenue
FROM figures;

-- name: revenue_percentiles
SELECT concat('P', share, IF(share = 50, ' (Median)', '')) AS percentile, amount AS value
FROM explode(array(10, 25, 50, 75, 90, 95, 99)) AS wanted (share)
LEFT JOIN vw_percentiles USING (share)
ORDER BY share;

-- name: revenue_moving_averages
SELECT *,
       ratio(sum(daily_revenue) OVER week, count(daily_revenue) OVER week) AS moving_avg_7days,
       ratio(sum(daily_revenue) OVER month, count(daily_revenue) OVER month) AS moving_avg_30days
FROM (
    SELECT trip_date, sum(n) AS trips, round(sum(paid), 2) AS daily_revenue
    FROM vw_subtotals WHERE trip_date IS NOT NULL GROUP BY ALL
)
WINDOW week AS (ORDER BY trip_date ROWS 6 PRECEDING),
       month AS (ORDER BY trip_date ROWS 29 PRECEDING)
ORDER BY trip_date;

-- name: payment_month_cohorts
SELECT payment_type_name, trunc(trip_date, 'month') AS cohort_month,
       sum(n) AS trips, round(sum(paid), 2) AS cohort_revenue
FROM vw_subtotals WHERE payment_type_name IS NOT NULL AND trip_date IS NOT NULL
GROUP BY ALL ORDER BY 2, 1;

-- name: trip_correlations
WITH coefficients AS (
    SELECT pair, round(try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), 4) AS r
    FROM vw_trip_measures
    LATERAL VIEW stack(3,
        1, trip_distance, total_amount,
        2, double(passenger_count), total_amount,
        3, trip_distance, tip_amount
    ) AS pair, x, y
    WHERE trip_distance IS NOT NULL AND passenger_count IS NOT NULL AND y IS NOT NULL
    GROUP BY pair
    HAVING min(x) < max(x) AND min(y) < max(y)
)
SELECT max(r) FILTER (WHERE pair = 1) AS distance_revenue_correlation,
       max(r) FILTER (WHERE pair = 2) AS passenger_revenue_correlation,
       max(r) FILTER (WHERE pair = 3) AS distance_tip_correlation
FROM coefficients;

-- Only the 50 trips that are shown are looked up in the large datetime dimension.
-- name: revenue_outliers
WITH fenced AS (
    SELECT *, (SELECT struct(avg(total_amount) AS mean, 3 * std(total_amount) AS reach)
               FROM fact_table) AS fences
    FROM vw_trip_measures
), dearest AS (
    SELECT * FROM fenced WHERE abs(total_amount - fences.mean) > fences.reach
    ORDER BY total_amount DESC, trip_id LIMIT 50
)
SELECT trip_id, tpep_pickup_datetime, trip_distance, total_amount,
       IF(total_amount > fences.mean, 'High Outlier', 'Low Outlier') AS outlier_type
FROM dearest
LEFT JOIN (SELECT * FROM datetime_dim SEMI JOIN dearest USING (datetime_id)) USING (datetime_id)
ORDER BY total_amount DESC, trip_id;

-- name: revenue_segments
SELECT revenue_segment, trip_count, round(paid, 2) AS segment_revenue,
       ratio(paid, n_paid) AS avg_revenue,
       ratio(100 * trip_count, (SELECT sum(n) FROM vw_amounts)) AS pct_of_trips
FROM (
    SELECT IF(amount >= 50, 'High Value (>= $50)',
              IF(amount >= 20, 'Medium Value ($20-$50)', 'Low Value (< $20)')) AS revenue_segment,
           sum(n) AS trip_count, sum(n) FILTER (WHERE amount IS NOT NULL) AS n_paid,
           sum(CAST(amount AS DECIMAL(28, 10)) * n) AS paid
    FROM vw_amounts GROUP BY ALL
)
ORDER BY segment_revenue DESC;

-- name: payment_comparison
SELECT *, ratio(100 * trips, sum(trips) OVER ()) AS market_share_pct
FROM (
    SELECT payment_type_name, sum(n) AS trips, round(sum(paid), 2) AS total_revenue,
           ratio(sum(paid), sum(n_paid)) AS avg_revenue,
           ratio(sum(tip), sum(n_tip)) AS avg_tip,
           ratio(sum(tip_pct), sum(n_tip_pct)) AS avg_tip_percentage
    FROM vw_subtotals WHERE payment_type_name IS NOT NULL GROUP BY payment_type_name
)
ORDER BY total_revenue DESC;

-- name: peak_hours
SELECT *, ratio(100 * trips, sum(trips) OVER ()) AS pct_of_total_trips
FROM (
    SELECT pick_hour, sum(n) AS trips, round(sum(paid), 2) AS revenue,
           ratio(sum(paid), sum(n_paid)) AS avg_fare
    FROM vw_subtotals WHERE pick_hour IS NOT NULL GROUP BY pick_hour
)
ORDER BY trips DESC, pick_hour;

-- name: weekday_pattern
SELECT * EXCEPT (day_number)
FROM (
    SELECT dayofweek(trip_date) AS day_number, date_format(trip_date, 'EEEE') AS day_of_week,
           sum(n) AS trips, round(sum(paid), 2) AS revenue,
           ratio(sum(paid), sum(n_paid)) AS avg_fare
    FROM vw_subtotals WHERE trip_date IS NOT NULL GROUP BY 1, 2
    ORDER BY day_number
);

-- name: top_rate_codes
WITH rates AS (
    SELECT rate_code_name, sum(n) AS trips, sum(paid) AS paid
    FROM vw_subtotals WHERE rate_code_name IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT * EXCEPT (paid), round(paid, 2) AS revenue,
           rank() OVER (ORDER BY paid DESC) AS revenue_rank
    FROM rates
)
SELECT * FROM placed WHERE revenue_rank <= 5 ORDER BY revenue_rank, rate_code_name;

-- The KPI views and the business metrics.

-- name: daily_view
CREATE OR REPLACE VIEW vw_daily_kpis AS
SELECT trip_date AS metric_date, sum(n) AS total_trips, count(DISTINCT vendorid) AS active_vendors,
       round(sum(paid), 2) AS total_revenue, ratio(sum(paid), sum(n_paid)) AS avg_trip_value,
       round(sum(tip), 2) AS total_tips, ratio(sum(tip), sum(n_tip)) AS avg_tip,
       round(sum(miles), 2) AS total_distance, ratio(sum(miles), sum(n_miles)) AS avg_distance,
       ratio(100 * sum(tip), sum(fare)) AS tip_percentage
FROM vw_subtotals WHERE trip_date IS NOT NULL
GROUP BY trip_date;

-- name: hourly_view
CREATE OR REPLACE VIEW vw_hourly_kpis AS
SELECT pick_hour, sum(n) AS trips, round(sum(paid), 2) AS revenue,
       ratio(sum(paid), sum(n_paid)) AS avg_fare, round(sum(tip), 2) AS tips,
       ratio(sum(miles), sum(n_miles)) AS avg_distance
FROM vw_subtotals WHERE pick_hour IS NOT NULL
GROUP BY pick_hour;

-- name: daily_kpis
TABLE vw_daily_kpis ORDER BY metric_date;

-- name: hourly_kpis
TABLE vw_hourly_kpis ORDER BY pick_hour;

-- name: kpi_dashboard
WITH figures AS (
    SELECT ratio(sum(paid), 1) AS revenue, double(zeroifnull(sum(n))) AS trips,
           ratio(sum(paid), sum(n_paid)) AS per_trip, ratio(sum(miles), sum(n_miles)) AS distance,
           ratio(sum(tip), 1) AS tips, ratio(sum(tip_pct), sum(n_tip_pct)) AS tip_share,
           ratio(100 * sum(n_tipped), sum(n)) AS tipped_share
    FROM vw_subtotals
)
SELECT stack(7,
           'Total Revenue', revenue, 'USD',
           'Total Trips', trips, 'Trips',
           'Average Trip Value', per_trip, 'USD',
           'Average Trip Distance', distance, 'Miles',
           'Total Tips', tips, 'USD',
           'Average Tip Percentage', tip_share, '%',
           'Tip Rate', tipped_share, '%'
       ) AS (kpi_name, kpi_value, unit),
       'Higher is better' AS direction
FROM figures;

-- name: daily_revenue_growth
SELECT * EXCEPT (week_ago),
       ratio(100 * (revenue - prev_day_revenue), prev_day_revenue) AS day_over_day_growth_pct,
       ratio(100 * (revenue - week_ago), week_ago) AS week_over_week_growth_pct
FROM (
    SELECT trip_date, sum(paid) AS revenue,
           lag(sum(paid)) OVER days AS prev_day_revenue, lag(sum(paid), 7) OVER days AS week_ago
    FROM vw_subtotals WHERE trip_date IS NOT NULL GROUP BY trip_date
    WINDOW days AS (ORDER BY trip_date)
)
ORDER BY trip_date DESC LIMIT 30;

-- name: weekly_performance
WITH weeks AS (
    SELECT trunc(trip_date, 'week') AS week_start, sum(n) AS trips, round(sum(paid), 2) AS revenue
    FROM vw_subtotals WHERE trip_date IS NOT NULL GROUP BY ALL
)
SELECT * EXCEPT (before), before.trips AS prev_week_trips, before.revenue AS prev_week_revenue,
       ratio(100 * (trips - before.trips), before.trips) AS trips_wow_change_pct,
       ratio(100 * (revenue - before.revenue), before.revenue) AS revenue_wow_change_pct
FROM (SELECT *, lag(struct(trips, revenue)) OVER (ORDER BY week_start) AS before FROM weeks)
ORDER BY week_start DESC;

-- name: monthly_performance
SELECT year(trip_date) AS pick_year, month(trip_date) AS pick_month, sum(n) AS trips,
       round(sum(paid), 2) AS revenue, ratio(sum(paid), sum(n_paid)) AS avg_trip_value,
       round(sum(tip), 2) AS total_tips, ratio(sum(miles), sum(n_miles)) AS avg_distance
FROM vw_subtotals WHERE trip_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2;

-- name: revenue_by_payment
SELECT * EXCEPT (paid), ratio(100 * paid, sum(paid) OVER ()) AS revenue_share_pct
FROM (
    SELECT payment_type_name, sum(n) AS trips, round(sum(paid), 2) AS total_revenue,
           ratio(sum(paid), sum(n_paid)) AS avg_revenue, sum(paid) AS paid
    FROM vw_subtotals WHERE payment_type_name IS NOT NULL GROUP BY payment_type_name
)
ORDER BY total_revenue DESC;

-- name: tip_efficiency
SELECT payment_type_name, sum(n) AS trips, round(sum(tip), 2) AS total_tips,
       ratio(sum(tip), sum(n_tip)) AS avg_tip, ratio(100 * sum(n_tipped), sum(n)) AS tip_rate_pct
FROM vw_subtotals WHERE payment_type_name IS NOT NULL
GROUP BY payment_type_name ORDER BY total_tips DESC;

-- name: passenger_shares
SELECT *, ratio(100 * trips, sum(trips) OVER ()) AS trip_share_pct
FROM (
    SELECT passenger_count, sum(n) AS trips, round(sum(paid), 2) AS revenue,
           ratio(sum(paid), sum(n_paid)) AS avg_fare
    FROM vw_subtotals WHERE passenger_count IS NOT NULL GROUP BY passenger_count
)
ORDER BY passenger_count;

-- name: trip_volume
WITH figures AS (
    SELECT double(max(trips)) AS most, min_by(pick_hour, (-trips, pick_hour)) AS busiest,
           ratio(sum(trips), count(*)) AS mean
    FROM vw_hourly_kpis
)
SELECT stack(2, 'Peak Hour', most, busiest, 'Average Trips per Hour', mean, NULL)
       AS (metric, value, detail)
FROM figures;

-- The dimension holds exactly the distances that occur, so the longest is found without the facts.
-- name: distance_metrics
WITH figures AS (
    SELECT ratio(sum(miles), sum(n_miles)) AS mean, ratio(sum(miles), 1) AS total FROM vw_subtotals
)
SELECT stack(3,
           'Average Trip Distance', mean,
           'Total Distance Traveled', total,
           'Longest Trip', (SELECT max(trip_distance) FROM trip_distance_dim)
       ) AS (metric, value),
       'Miles' AS unit
FROM figures;

-- name: revenue_per_mile
SELECT ratio(sum(paid), sum(miles)) AS revenue_per_mile,
       ratio(sum(per_mile), sum(n_per_mile)) AS avg_revenue_per_mile
FROM vw_subtotals WHERE has_distance;

SELECT count(*) AS total_trips,
       round(sum(paid), 2)::DOUBLE AS total_revenue,
       round(sum(paid * 100) / count(paid)) / 100 AS mean_revenue,
       round(stddev_samp(total_amount)::DECIMAL(28, 9), 2)::DOUBLE AS std_dev_revenue,
       round(min(paid), 2)::DOUBLE AS min_revenue,
       round(max(paid), 2)::DOUBLE AS max_revenue,
       round(quantile_cont(paid, 0.5), 2)::DOUBLE AS median_revenue,
       round(quantile_cont(paid, 0.25), 2)::DOUBLE AS q1_revenue,
       round(quantile_cont(paid, 0.75), 2)::DOUBLE AS q3_revenue
FROM trip

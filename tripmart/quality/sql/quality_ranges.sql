SELECT *, 100 * (total_rows - violations) / nullif(total_rows, 0) AS valid_pct
FROM (
    SELECT unnest(['negative_revenue', 'high_revenue_outliers', 'negative_fare',
                   'negative_distance', 'extreme_distance', 'any_violation']) AS rule_name,
           count(*) AS total_rows,
           unnest([count(*) FILTER (paid < 0), count(*) FILTER (paid > 1000),
                   count(*) FILTER (fare < 0), count(*) FILTER (miles < 0),
                   count(*) FILTER (miles > 100),
                   count(*) FILTER (least(paid, fare, miles) < 0 OR paid > 1000 OR miles > 100)
           ]) AS violations
    FROM trip
)

WITH RECURSIVE bounds AS (
    SELECT 1 AS round_no, '-inf'::DOUBLE AS low, 'inf'::DOUBLE AS high
    UNION ALL
    SELECT round_no + 1,
           greatest(low, avg(paid) - 3 * stddev_samp(paid)),
           least(high, avg(paid) + 3 * stddev_samp(paid))
    FROM bounds JOIN trip ON total_amount BETWEEN low AND high
    WHERE round_no <= 20
    GROUP BY round_no, low, high
    HAVING count(*) >= 2
), passes AS (
    SELECT this.round_no, count(*) AS trips, avg(paid) AS mean_revenue,
           stddev_samp(paid) AS std_revenue,
           count(*) FILTER (total_amount > next.high) AS removed_high,
           count(*) FILTER (total_amount < next.low) AS removed_low
    FROM bounds AS this
    JOIN bounds AS next ON next.round_no = this.round_no + 1
    JOIN trip ON total_amount BETWEEN this.low AND this.high
    GROUP BY this.round_no
)
SELECT * FROM passes
WHERE round_no <= ALL (SELECT round_no FROM passes WHERE removed_high + removed_low = 0)

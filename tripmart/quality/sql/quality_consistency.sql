WITH judged AS (
    SELECT abs(round(total_amount - fare_amount - extra - mta_tax - tip_amount - tolls_amount
                     - improvement_surcharge, 4)) > 0.005 AS total_not_sum_of_charges,
           minutes <= 0 AS dropoff_not_after_pickup,
           minutes > 12 * 60 AS longer_than_12_hours,
           minutes > 0 AND 60 * trip_distance > 100 * minutes AS faster_than_100_mph,
           payment_type_name = 'Cash' AND tip <> 0 AS tip_on_cash_trip,
           ratecodeid NOT BETWEEN 1 AND 6 AS unlisted_rate_code,
           payment_type NOT BETWEEN 1 AND 6 AS unlisted_payment_code,
           store_and_fwd_flag <> 'Y' AND store_and_fwd_flag <> 'N' AS unlisted_flag
    FROM trip
), counted AS (
    SELECT count(*) AS total_rows, count(nullif(COLUMNS(*), false))
    FROM (SELECT *, greatest(*COLUMNS(*)) AS any_violation FROM judged)
)
SELECT rule_name, total_rows, violations,
       100 * (total_rows - violations) / nullif(total_rows, 0) AS valid_pct
FROM counted UNPIVOT (violations FOR rule_name IN (COLUMNS(* EXCLUDE (total_rows))))

-- The n-th refund of a ride and amount is matched if there is an n-th charge.
WITH records AS (
    SELECT pickup, paid,
           (vendorid, pickup, tpep_dropoff_datetime, pickup_longitude + 0, pickup_latitude + 0)
               AS ride,
           row_number() OVER (PARTITION BY ride, paid) AS nth
    FROM trip WHERE pickup IS NOT NULL
)
SELECT refund.pickup::DATE AS trip_date, count(*) AS refunds,
       round(-sum(refund.paid), 2)::DOUBLE AS refunded_amount,
       count(*) - count(charge.paid) AS unmatched_refunds,
       round(-sum(refund.paid + coalesce(charge.paid, 0)), 2)::DOUBLE AS unmatched_amount
FROM records AS refund
LEFT JOIN records AS charge
       ON charge.ride IS NOT DISTINCT FROM refund.ride
      AND charge.paid = -refund.paid AND charge.nth = refund.nth
WHERE refund.paid < 0
GROUP BY ALL

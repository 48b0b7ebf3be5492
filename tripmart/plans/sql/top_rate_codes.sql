SELECT rate_code_name, count(*) AS trips, round(sum(paid), 2)::DOUBLE AS revenue,
       (rank() OVER (ORDER BY sum(paid) DESC NULLS LAST))::INT AS revenue_rank
FROM trip
WHERE ratecodeid IS NOT NULL
GROUP BY 1
QUALIFY revenue_rank <= 5

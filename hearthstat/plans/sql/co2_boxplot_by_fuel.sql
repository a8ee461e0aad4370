WITH fenced AS (
    SELECT main_fuel_std, co2, quantile_cont(co2, [0.25, 0.5, 0.75]) OVER (PARTITION BY main_fuel_std) AS q,
           greatest(q[1] - co2, co2 - q[3]) <= 1.5 * (q[3] - q[1]) + 1e-9 AS inside
    FROM labelled WHERE co2 BETWEEN 0 AND 30
)
SELECT main_fuel_std, count(*) AS n_cert, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(co2) FILTER (inside) AS whisker_low, max(co2) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL

WITH fenced AS (
    SELECT *, quantile_cont(score, [0.25, 0.5, 0.75]) OVER (PARTITION BY factor, group_label) AS q,
           greatest(q[1] - score, score - q[3]) <= 1.5 * (q[3] - q[1]) + 1e-9 AS inside
    FROM (SELECT score, policy_period AS period, age_band_std AS age, main_fuel_std AS fuel FROM scored)
    UNPIVOT (group_label FOR factor IN (period, age, fuel))
)
SELECT factor, group_label, count(*) AS n_cert, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(score) FILTER (inside) AS whisker_low, max(score) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL

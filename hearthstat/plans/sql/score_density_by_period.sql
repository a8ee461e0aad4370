WITH curves AS (
    SELECT policy_period, stddev_samp(score) * pow(count(*), -0.2) AS bandwidth,
           min(score) - 3 * bandwidth AS lo, max(score) + 3 * bandwidth AS hi
    FROM scored WHERE policy_period IS NOT NULL GROUP BY policy_period HAVING min(score) < max(score)
), points AS (
    SELECT policy_period, step::INT AS point_no, bandwidth, lo + (hi - lo) * step / 199 AS x
    FROM curves, range(200) steps (step)
)
SELECT policy_period, point_no, bandwidth, x,
       sum(exp(-pow((x - score) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi()))
       / (SELECT count(policy_period) FROM scored) AS density
FROM points JOIN scored USING (policy_period) GROUP BY policy_period, point_no, bandwidth, x

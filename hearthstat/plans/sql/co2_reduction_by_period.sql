WITH means AS (
    SELECT policy_period, count(lmk_key) AS n_rows, count(DISTINCT lmk_key) AS n_distinct, avg(co2) AS mean_co2
    FROM periods LEFT JOIN (FROM register WHERE co2 BETWEEN 0 AND 30) USING (policy_period) GROUP BY ALL
)
SELECT means.*, 100 * (at_first - mean_co2) / nullif(at_first, 0) AS reduction_pct
FROM means, (SELECT mean_co2 AS at_first FROM means WHERE policy_period = 'Pre-GreenDeal')

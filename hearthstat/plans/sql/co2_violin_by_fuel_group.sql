WITH grouped AS (
    SELECT co2, lower(main_fuel) AS fuel,
           CASE WHEN regexp_matches(fuel, 'gas') THEN 'gas'
                WHEN regexp_matches(fuel, 'electric') THEN 'electricity'
                WHEN regexp_matches(fuel, 'oil') THEN 'oil'
                WHEN regexp_matches(fuel, 'lpg|liquefied petroleum') THEN 'lpg'
                WHEN regexp_matches(fuel, 'biomass|wood|pellet') THEN 'biomass/wood'
                WHEN regexp_matches(fuel, 'heat pump') THEN 'heat pump'
                WHEN regexp_matches(fuel, 'community|district') THEN 'community_heat'
                ELSE 'other/unknown' END AS fuel_group
    FROM register WHERE co2 BETWEEN 0 AND 30
), curves AS (
    SELECT fuel_group, count(*) AS n_cert, stddev_samp(co2) * pow(count(*), -0.2) AS bandwidth,
           min(co2) AS lo, max(co2) AS hi
    FROM grouped GROUP BY fuel_group HAVING lo < hi
), points AS (
    SELECT *, step::INT AS point_no, lo + (hi - lo) * step / 99 AS x FROM curves, range(100) steps (step)
)
SELECT fuel_group, point_no, n_cert, x,
       avg(exp(-pow((x - co2) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
FROM points JOIN grouped USING (fuel_group) GROUP BY ALL

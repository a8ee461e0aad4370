WITH checked AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day,
           (lodgement_year NOT BETWEEN 2008 AND 2025) IS TRUE AS by_year,
           (score BETWEEN 1 AND 100) IS NOT TRUE AS by_score,
           (co2 BETWEEN 0 AND 30) IS NOT TRUE AS by_co2,
           (area BETWEEN 20 AND 1000) IS NOT TRUE AS by_area
    FROM deliveries
)
SELECT received_day, count(*) AS n_rows, count(*) FILTER (by_year) AS bad_year,
       count(*) FILTER (by_score) AS bad_efficiency, count(*) FILTER (by_co2) AS bad_co2,
       count(*) FILTER (by_area) AS bad_floor_area,
       count(*) FILTER (by_year OR by_score OR by_co2 OR by_area) AS n_bad, n_bad = 0 AS ok
FROM checked GROUP BY received_day

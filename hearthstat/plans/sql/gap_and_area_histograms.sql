WITH cells AS (
    FROM (SELECT efficiency_gap, total_floor_area FROM scored
          WHERE potential_energy_efficiency BETWEEN score AND 100 AND area BETWEEN 20 AND 1000)
    UNPIVOT (x FOR measure IN (*))
), ranges AS (
    SELECT measure, if(measure = 'efficiency_gap', 40, 50) AS k,
           min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells GROUP BY measure
), binned AS (
    SELECT measure, x, least(floor(k * (x - lo) / (hi - lo) + 1e-9), k - 1)::INT AS bin_no
    FROM cells JOIN ranges USING (measure)
)
SELECT measure, bin_no, lo + bin_no * (hi - lo) / k AS bin_low, lo + (bin_no + 1) * (hi - lo) / k AS bin_high,
       count(x) AS n_cert
FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM ranges) LEFT JOIN binned USING (measure, bin_no) GROUP BY ALL

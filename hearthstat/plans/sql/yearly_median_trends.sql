SELECT lodgement_year, count(*) AS n_cert, avg(score) AS mean_epc, median(score) AS median_epc,
       avg(co2) AS mean_co2, median(co2) AS median_co2
FROM scored WHERE co2 BETWEEN 0 AND 30 AND lodgement_year IS NOT NULL GROUP BY ALL

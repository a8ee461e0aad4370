SELECT lodgement_year, count(*) AS n_cert, avg(score) AS mean_epc, avg(co2) AS mean_co2,
       avg((score < 69)::INT) AS below_c_share
FROM (SELECT DISTINCT delivery_id, lodgement_year, score, co2 FROM deliveries)
WHERE score BETWEEN 1 AND 100 AND co2 BETWEEN 0 AND 30 AND lodgement_year IS NOT NULL GROUP BY ALL

SELECT lodgement_year, main_fuel_std, count(*) AS n_cert,
       count(*) / sum(count(*)) OVER (PARTITION BY lodgement_year) AS fuel_share
FROM labelled WHERE lodgement_year IS NOT NULL GROUP BY lodgement_year, main_fuel_std

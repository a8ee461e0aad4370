SELECT lodgement_year, month(lodged)::INT AS lodgement_month, count(*) AS n_cert,
       count(DISTINCT building_reference_number) AS n_dwellings
FROM register GROUP BY ALL

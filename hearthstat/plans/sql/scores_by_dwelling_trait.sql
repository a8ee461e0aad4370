SELECT factor, group_label, count(*) AS n_cert, avg(score) AS mean_epc, median(score) AS median_epc
FROM (SELECT score, property_type, tenure_std AS tenure, age_band_std AS age FROM scored)
UNPIVOT (group_label FOR factor IN (property_type, tenure, age)) GROUP BY ALL

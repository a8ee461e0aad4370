SELECT age_group, rating, age_order, count(lmk_key) AS n_cert
FROM (FROM broad_age_groups, bands)
LEFT JOIN (SELECT lmk_key, age_order, current_energy_rating AS rating FROM broadly_aged) USING (age_order, rating)
GROUP BY ALL

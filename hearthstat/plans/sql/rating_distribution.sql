SELECT rating, band_score, count(lmk_key) AS n_cert, count(lmk_key) / nullif(sum(count(lmk_key)) OVER (), 0) AS share
FROM bands LEFT JOIN certificates ON current_energy_rating = rating GROUP BY rating, band_score

SELECT local_authority_label, lodgement_year, count(*) AS n_cert, avg(score) AS mean_epc,
       100 * avg((score < 69)::INT) AS below_c_pct
FROM scored WHERE local_authority_label IS NOT NULL AND lodgement_year IS NOT NULL GROUP BY ALL

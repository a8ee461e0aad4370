SELECT cut_year, CASE WHEN lodgement_year < cut_year THEN 'Pre' ELSE 'Post' END AS side,
       count(*) AS n_cert, avg(score) AS mean_epc,
       quantile_cont(score, 0.25) AS q1, median(score) AS median, quantile_cont(score, 0.75) AS q3
FROM scored, (VALUES (2018), (2020)) cuts (cut_year) WHERE lodgement_year IS NOT NULL GROUP BY ALL

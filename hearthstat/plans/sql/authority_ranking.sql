SELECT local_authority, authority_name, count(*) AS n_cert, avg(score) AS mean_epc,
       row_number() OVER (ORDER BY avg(score), local_authority)::INT AS rank_no
FROM scored LEFT JOIN authorities USING (local_authority)
WHERE local_authority IS NOT NULL GROUP BY local_authority, authority_name

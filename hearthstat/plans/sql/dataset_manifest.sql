SELECT count(*) AS n_rows, min(lodgement_year) AS year_min, max(lodgement_year) AS year_max,
       count(DISTINCT local_authority_label) AS local_authorities,
       count(*) FILTER (policy_period = 'Pre-GreenDeal') AS n_pre_greendeal,
       count(*) FILTER (policy_period = 'GreenDeal-ECO1') AS n_greendeal_eco1,
       count(*) FILTER (policy_period = 'ECO2') AS n_eco2,
       count(*) FILTER (policy_period = 'MEES') AS n_mees,
       count(*) FILTER (policy_period = 'Post-Strategy') AS n_post_strategy
FROM model_table

SELECT policy_period, period_order, count(rating) AS n_cert,
       100 * avg((rating = 'A')::INT) AS pct_a, 100 * avg((rating = 'B')::INT) AS pct_b,
       100 * avg((rating = 'C')::INT) AS pct_c, 100 * avg((rating = 'D')::INT) AS pct_d,
       100 * avg((rating = 'E')::INT) AS pct_e, 100 * avg((rating = 'F')::INT) AS pct_f,
       100 * avg((rating = 'G')::INT) AS pct_g
FROM periods
LEFT JOIN (SELECT policy_period, rating FROM register JOIN bands ON rating = current_energy_rating)
USING (policy_period) GROUP BY ALL

SELECT policy_period, period_order,
       avg(current_energy_efficiency) AS mean_epc, median(current_energy_efficiency) AS median_epc,
       avg(co2_emissions_current) AS mean_co2, median(co2_emissions_current) AS median_co2,
       avg(below_c::INT) AS below_c_share, count(lmk_key) AS n_cert
FROM periods LEFT JOIN model_table USING (policy_period) GROUP BY ALL

SELECT policy_period, avg(current_energy_efficiency) AS mean_epc, avg(co2_emissions_current) AS mean_co2,
       avg(below_c::INT) AS below_c_share
FROM model_table WHERE policy_period IS NOT NULL GROUP BY ALL

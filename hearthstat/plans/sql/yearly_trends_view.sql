SELECT lodgement_year, avg(current_energy_efficiency) AS mean_epc, avg(co2_emissions_current) AS mean_co2
FROM model_table WHERE lodgement_year IS NOT NULL GROUP BY ALL

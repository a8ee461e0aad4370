SELECT lmk_key, current_energy_efficiency, potential_energy_efficiency, total_floor_area, energy_consumption_current,
       co2_emissions_current, number_habitable_rooms, number_heated_rooms, floor_height,
       coalesce(lodgement_year <= 2021, false) AS in_core_years
FROM register
WHERE score BETWEEN 1 AND 100 AND potential_energy_efficiency BETWEEN 1 AND 100 AND area BETWEEN 20 AND 500
  AND energy_consumption_current BETWEEN 50 AND 5000 AND co2 BETWEEN 0 AND 30
  AND number_habitable_rooms BETWEEN 1 AND 20 AND number_heated_rooms BETWEEN 1 AND 20 AND floor_height BETWEEN 2 AND 4

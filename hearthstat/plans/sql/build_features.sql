SELECT lmk_key, building_reference_number, local_authority, current_energy_efficiency, potential_energy_efficiency,
       construction_age_band, main_fuel, built_form, mains_gas_flag, mechanical_ventilation, tenure,
       number_habitable_rooms, number_heated_rooms, number_habitable_rooms_missing, number_heated_rooms_missing,
       mains_gas_flag_missing, mechanical_ventilation_missing, tenure_missing,
       lodgement_year, log_floor_area, policy_period, new_build_share
FROM model_table

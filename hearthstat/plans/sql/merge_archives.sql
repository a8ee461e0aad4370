SELECT archive_name,
       texts[list_position(names, 'lmk_key')] AS lmk_key,
       texts[list_position(names, 'building_reference_number')] AS building_reference_number,
       texts[list_position(names, 'postcode')] AS postcode,
       texts[list_position(names, 'posttown')] AS posttown,
       texts[list_position(names, 'county')] AS county,
       texts[list_position(names, 'local_authority')] AS local_authority,
       texts[list_position(names, 'local_authority_label')] AS local_authority_label,
       texts[list_position(names, 'lodgement_date')] AS lodgement_date,
       texts[list_position(names, 'current_energy_rating')] AS current_energy_rating,
       texts[list_position(names, 'potential_energy_rating')] AS potential_energy_rating,
       numbers[list_position(names, 'current_energy_efficiency')] AS current_energy_efficiency,
       numbers[list_position(names, 'potential_energy_efficiency')] AS potential_energy_efficiency,
       numbers[list_position(names, 'energy_consumption_current')] AS energy_consumption_current,
       numbers[list_position(names, 'energy_consumption_potential')] AS energy_consumption_potential,
       numbers[list_position(names, 'co2_emissions_current')] AS co2_emissions_current,
       numbers[list_position(names, 'co2_emissions_potential')] AS co2_emissions_potential,
       numbers[list_position(names, 'co2_emiss_curr_per_floor_area')] AS co2_emiss_curr_per_floor_area,
       numbers[list_position(names, 'total_floor_area')] AS total_floor_area,
       texts[list_position(names, 'property_type')] AS property_type,
       texts[list_position(names, 'built_form')] AS built_form,
       texts[list_position(names, 'construction_age_band')] AS construction_age_band,
       numbers[list_position(names, 'number_habitable_rooms')] AS number_habitable_rooms,
       numbers[list_position(names, 'number_heated_rooms')] AS number_heated_rooms,
       numbers[list_position(names, 'floor_height')] AS floor_height,
       texts[list_position(names, 'mechanical_ventilation')] AS mechanical_ventilation,
       texts[list_position(names, 'main_fuel')] AS main_fuel,
       texts[list_position(names, 'main_heating_controls')] AS main_heating_controls,
       numbers[list_position(names, 'low_energy_lighting')] AS low_energy_lighting,
       texts[list_position(names, 'mains_gas_flag')] AS mains_gas_flag,
       texts[list_position(names, 'tenure')] AS tenure,
       texts[list_position(names, 'transaction_type')] AS transaction_type
FROM csv_lines WHERE outcome = 'loaded'

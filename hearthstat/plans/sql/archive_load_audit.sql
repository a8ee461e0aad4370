SELECT archive_name,
       count(*) AS n_lines,
       count(*) FILTER (outcome = 'empty') AS n_empty,
       count(*) FILTER (outcome = 'no_header') AS n_no_header,
       count(*) FILTER (outcome = 'malformed') AS n_malformed,
       count(*) FILTER (outcome = 'loaded') AS n_loaded,
       count(*) FILTER (outcome = 'loaded' AND len([
           name FOR name IN [
               'current_energy_efficiency', 'potential_energy_efficiency', 'energy_consumption_current',
               'energy_consumption_potential', 'co2_emissions_current', 'co2_emissions_potential',
               'co2_emiss_curr_per_floor_area', 'total_floor_area', 'number_habitable_rooms',
               'number_heated_rooms', 'floor_height', 'low_energy_lighting']
           IF texts[list_position(names, name)] IS NOT NULL AND numbers[list_position(names, name)] IS NULL
       ]) > 0) AS n_bad_number
FROM csv_lines GROUP BY ALL

SELECT lmk_key, lodged AS lodgement_date, count(*) OVER (PARTITION BY lmk_key) AS n_versions,
       building_reference_number, local_authority, current_energy_rating, current_energy_efficiency,
       potential_energy_efficiency, co2_emissions_current, total_floor_area
FROM register
QUALIFY row_number() OVER (
    PARTITION BY lmk_key
    ORDER BY lodged DESC NULLS FIRST, building_reference_number DESC, local_authority DESC, current_energy_rating DESC,
             score DESC, potential_energy_efficiency DESC, co2 DESC, area DESC) = 1

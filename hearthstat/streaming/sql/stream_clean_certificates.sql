SELECT delivery_id, lmk_key, local_authority, local_authority_label, lodged AS lodgement_date,
       current_energy_efficiency, co2_emissions_current, total_floor_area,
       coalesce(fuels.standard_label, 'other') AS main_fuel_std,
       coalesce(tenures.standard_label, 'Unknown') AS tenure_std,
       coalesce(ages.standard_label, age_text, 'Unknown') AS age_band_std,
       potential_energy_efficiency - score AS efficiency_gap,
       mains_gas_flag IS NOT DISTINCT FROM 'Y' AS has_mains_gas, score < 69 AS below_c
FROM (SELECT *, regexp_replace(construction_age_band, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS age_text FROM deliveries)
LEFT JOIN fuel_labels fuels ON fuels.raw_label = main_fuel
LEFT JOIN tenure_labels tenures ON tenures.raw_label = tenure
LEFT JOIN age_labels ages ON ages.raw_label = age_text
WHERE local_authority_label IN (SELECT authority_name FROM authorities WHERE in_study)
  AND isfinite(score) AND isfinite(potential_energy_efficiency) AND potential_energy_efficiency >= score
  AND area BETWEEN 20 AND 1000 AND co2 BETWEEN 0 AND 30
